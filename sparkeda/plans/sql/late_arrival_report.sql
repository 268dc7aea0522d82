-- Whole days between each landing and the first landing of the same
-- simulated hour, counted per transaction type.
with first_landing as (
    select step, min(loaded_at) as first_at from transfers group by step
)
select
    t.type,
    cast(floor((epoch_us(t.loaded_at) - epoch_us(f.first_at)) / 86400000000.0) as bigint) as days_late,
    count(distinct t.txn_id) as records,
    count(*) as deliveries
from transfers t
left join first_landing f using (step)
group by 1, 2
