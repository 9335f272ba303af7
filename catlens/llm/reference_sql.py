"""DuckDB SQL that states what training-data jobs return, for tests."""

RANKED_SEARCH = r"""
with doc_terms as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents),
item_terms as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark),
lengths as (select doc_id, count(*) as n from doc_terms group by doc_id),
totals as (select count(*) as n_docs, sum(n) as n_terms from lengths),
factors as (select doc_id, 10 + (90 * n * n_docs) // n_terms as m from lengths, totals),
counts as (select doc_id, term, count(*) as tf from doc_terms where term in (select term from item_terms) group by doc_id, term),
weights as (
    select term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::bigint as w
    from counts, totals group by term),
scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::bigint as score
    from item_terms join counts using (term) join weights using (term) join factors using (doc_id)
    group by item_id, doc_id)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 10
"""
