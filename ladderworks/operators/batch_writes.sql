-- Each waiting row once.
SELECT DISTINCT *, row_seq AS write_order FROM participant_batches
