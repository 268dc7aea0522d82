-- Consecutive transfers of one sender whose old balance differs from the
-- previous new balance by more than one unit.
with t as (
    select distinct * from transfers
),
chain as (
    select
        nameOrig, txn_id, step, oldbalanceOrg,
        lag(txn_id) over w as prev_txn_id,
        lag(step) over w as prev_step,
        lag(newbalanceOrig) over w as prev_newbalanceOrig
    from t
    window w as (partition by nameOrig order by step nulls first, txn_id nulls first)
)
select
    nameOrig, txn_id, step, prev_txn_id, prev_step, prev_newbalanceOrig, oldbalanceOrg,
    oldbalanceOrg - prev_newbalanceOrig as gap
from chain
where prev_txn_id is not null
  and not isnan(oldbalanceOrg) and not isnan(prev_newbalanceOrig)
  and abs(oldbalanceOrg - prev_newbalanceOrig) > 1
