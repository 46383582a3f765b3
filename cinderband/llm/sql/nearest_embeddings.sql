-- The 20 best inner products of every twentieth vector, by scoring all pairs.
with vectors as (
    select vec_id, [floor(64 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
),
scores as (
    select q.vec_id as query_id, v.vec_id, list_dot_product(q.vector, v.vector)::bigint as score
    from vectors q
    join vectors v on q.vec_id <> v.vec_id
    where q.vec_id % 20 = 0
)
select
    query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id,
    score
from scores
qualify rank <= 20
