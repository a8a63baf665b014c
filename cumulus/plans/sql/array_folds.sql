WITH c AS (SELECT DISTINCT call_id, received_at, payload FROM calc_calls),
     o AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj FROM c),
     v AS (SELECT *,
             CASE WHEN is_obj THEN coalesce(json_type(payload, '$.operacion') = 'VARCHAR'
                  AND (payload ->> '$.operacion') IN ('suma', 'resta', 'multiplicacion', 'division'), false)
                  ELSE false END AS op_ok,
             CASE WHEN is_obj AND json_type(payload, '$.nums') = 'ARRAY'
                  THEN coalesce(list_bool_and(list_transform(json_extract(payload, '$.nums[*]'),
                         lambda x: json_type(x) = 'BIGINT'
                                   OR (json_type(x) = 'UBIGINT' AND coalesce(TRY_CAST(x AS UBIGINT) <= 9223372036854775807, false)))), true)
                  ELSE false END AS nums_ok
           FROM o),
     ok AS (SELECT call_id, CAST(json_extract(payload, '$.nums') AS BIGINT[]) AS nums
            FROM v WHERE is_obj AND op_ok AND nums_ok),
     r AS (SELECT *,
             coalesce(list_sum(list_transform(nums, lambda x: CAST(x AS HUGEINT))), 0) AS s,
             CASE WHEN len(nums) > 0 THEN CAST(nums[1] AS HUGEINT)
                  - coalesce(list_sum(list_transform(nums[2:], lambda x: CAST(x AS HUGEINT))), 0) END AS d
           FROM ok)
SELECT call_id, CAST(len(nums) AS INTEGER) AS n,
       CASE WHEN s BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(s AS BIGINT) END AS fold_sum,
       CASE WHEN d BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(d AS BIGINT) END AS fold_subtract,
       CASE WHEN len(nums) = 0 THEN 1.0
            ELSE list_reduce(list_transform(nums, lambda x: CAST(x AS DOUBLE)), lambda a, x: a * x) END AS fold_product,
       CASE WHEN len(nums) = 0 OR list_contains(nums[2:], 0) THEN NULL
            ELSE list_reduce(list_transform(nums, lambda x: CAST(x AS DOUBLE)), lambda a, x: a / x) END AS fold_divide
FROM r
