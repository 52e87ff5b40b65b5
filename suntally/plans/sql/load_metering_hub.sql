WITH opening AS {{steps/stored_readings}} SELECT * FROM {{steps/with_hub_files}}
