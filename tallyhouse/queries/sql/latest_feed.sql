-- Each transaction's last valid delivery.
SELECT * FROM ${valid_feed} QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY row_id DESC) = 1
