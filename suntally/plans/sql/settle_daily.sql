WITH settled AS {{steps/settled_standard}} SELECT * REPLACE ([[steps/whole_kwh]]) FROM {{steps/daily_statement}}
