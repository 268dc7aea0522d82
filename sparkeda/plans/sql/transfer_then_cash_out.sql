WITH c AS (
    SELECT DISTINCT ON (txn_id) *, upper(trim(type)) AS kind FROM transfers
    WHERE least(amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest) >= 0
        AND (amount + oldbalanceOrg + newbalanceOrig + oldbalanceDest + newbalanceDest) < 'infinity'::DOUBLE
)
SELECT o.txn_id AS cash_out_id, t.txn_id AS transfer_id, o.nameOrig AS account, o.step - t.step AS hours, t.amount AS transfer_amount,
    o.amount AS cash_out_amount, t.isFraud AS transfer_fraud, o.isFraud AS cash_out_fraud
FROM c o JOIN c t ON o.nameOrig = t.nameDest AND o.kind = 'CASH_OUT' AND t.kind = 'TRANSFER'
    AND o.step - t.step BETWEEN 0 AND 24 AND (o.step > t.step OR o.txn_id > t.txn_id)
QUALIFY row_number() OVER (PARTITION BY o.txn_id ORDER BY t.step DESC, t.txn_id DESC) = 1
