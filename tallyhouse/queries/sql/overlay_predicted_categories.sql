WITH latest AS (
    SELECT * FROM stored_predictions
    WHERE predicted_category IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY prediction_timestamp DESC NULLS LAST, id DESC
    ) = 1
)
SELECT tx_id, label AS base_category,
       if(label = 'other', coalesce(predicted_category, label), label) AS category,
       if(label = 'other', id, NULL) AS prediction_id
FROM ${labelled_ledger} LEFT JOIN latest ON transaction_id = tx_id
