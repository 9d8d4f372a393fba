SELECT * FROM prediction_snapshots
QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                           ORDER BY ingested_at DESC) = 1
