SELECT * FROM {{facts}} WHERE batch_no NOT IN (SELECT batch_no FROM stored_batches)
