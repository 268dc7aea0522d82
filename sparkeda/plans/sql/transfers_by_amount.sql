SELECT (row_number() OVER (ORDER BY CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST, txn_id))::BIGINT AS position,
       txn_id, type, amount FROM transfers
