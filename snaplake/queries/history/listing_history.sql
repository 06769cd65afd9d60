SELECT * EXCLUDE (run), valid_to IS NULL AS is_current
FROM (
    SELECT * EXCLUDE (process_date, next_date),
           min(process_date) AS valid_from, last(next_date ORDER BY process_date) AS valid_to
    FROM (
        SELECT chosen_rows.*, next_date,
               snapshot_no - row_number() OVER (
                   PARTITION BY id, address_1, address_2, address_3, brewery_type, city, country,
                                latitude, longitude, name, phone, postal_code, state,
                                state_province, street, website_url
                   ORDER BY process_date
               ) AS run
        FROM chosen_rows JOIN snapshot_dates USING (process_date)
    )
    GROUP BY ALL
)
