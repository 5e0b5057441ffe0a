SELECT * EXCLUDE (batch_no, scraped_at) FROM staged_listings WHERE country = 'Veldrovia'
