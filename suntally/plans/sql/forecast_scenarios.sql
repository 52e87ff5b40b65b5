WITH yields AS {{steps/yields}} SELECT * FROM {{steps/standard_scenarios}}
