WITH scenarios AS {{forecast_scenarios}} SELECT * FROM {{steps/settled}}
