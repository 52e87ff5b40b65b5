SELECT file_date, serial_number, channel, file_id, line_no, availability_utc, daily_total
FROM {{steps/winning_readings}}
