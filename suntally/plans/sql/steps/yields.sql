WITH readings AS {{steps/stored_readings}} SELECT * FROM {{steps/settlement_yield}}
