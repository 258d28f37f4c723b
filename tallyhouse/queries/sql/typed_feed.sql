-- Feed rows as delivered, with the time, the unrounded number and the amount read from their text.
SELECT *,
       try_cast(regexp_extract(
           trim(tx_time, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$'
       ) AS TIMESTAMP) AS typed_time,
       regexp_extract(translate(trim(amount, ' '), '$,', ''), '^[+-]?[0-9]+([.][0-9]+)?$') AS digits,
       try_cast(digits AS DOUBLE) AS number,
       try_cast(digits AS DECIMAL(15, 2)) AS typed_amount
FROM raw_transactions
