"""DuckDB reference queries for the jobs expressible in plain SQL. Tests compare job output against them."""

from tillhouse.llm.settings import (
    NUM_NEIGHBOURS,
    QUERY_STRIDE,
    REPEAT_WORDS,
    VECTOR_SCALE,
)

NEAREST_VECTORS = f"""
with vectors as (
    select vec_id, [floor({VECTOR_SCALE} * x::double)::bigint for x in embedding] as weights
    from embeddings where len([x for x in embedding if isfinite(x)]) = len(embedding)
),
scored as (
    select q.vec_id as query_id, v.vec_id,
        coalesce(list_sum([pair[1] * pair[2] for pair in list_zip(q.weights, v.weights)]), 0)::bigint as score
    from vectors q join vectors v on q.vec_id <> v.vec_id where q.vec_id % {QUERY_STRIDE} = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored qualify rank <= {NUM_NEIGHBOURS}"""

REPEATED_PASSAGES = rf"""
with split as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n from split),
windows as (
    select *, if(place + {REPEAT_WORDS} <= n + 1, md5(string_agg(word, ' ') over ahead), null) as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and {REPEAT_WORDS - 1} following)
),
counted as (select *, count(passage) over (partition by passage) > 1 as repeated from windows),
judged as (
    select *, bool_or(repeated) over (partition by doc_id order by place rows {REPEAT_WORDS - 1} preceding) as removed
    from counted
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join judged using (doc_id) group by doc_id"""
