SELECT * FROM ml_training_dataset
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY timestamp_15min DESC) <= 96
