WITH c AS (
    SELECT DISTINCT ON (txn_id) *, upper(trim(type)) AS kind FROM transfers
    WHERE least(amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest) >= 0
        AND (amount + oldbalanceOrg + newbalanceOrig + oldbalanceDest + newbalanceDest) < 'infinity'::DOUBLE
)
SELECT a.txn_id AS first_id, b.txn_id AS second_id, b.step - a.step AS hours, a.amount AS first_amount, b.amount AS second_amount,
    coalesce(a.nameDest = b.nameDest, false) AS same_recipient
FROM c a JOIN c b ON a.nameOrig = b.nameOrig AND a.kind = b.kind AND b.step - a.step BETWEEN 0 AND 24 AND (a.step < b.step OR a.txn_id < b.txn_id)
WHERE abs(a.amount - b.amount) <= 0.01::DOUBLE * greatest(a.amount, b.amount)
