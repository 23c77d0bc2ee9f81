"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a brute-force statement of one job over the input tables
registered as views under their own names; tests run them and compare with
the Spark jobs. They favour plainness over speed: the multi-term search, for
one, scores every plot against every query instead of padding a short list.
Jobs whose result depends on MurmurHash3 buckets, approximations or chosen
samples of hash order have no entry here and are tested other ways.
"""

from __future__ import annotations

# Patterns shared with lexigraph.functions.text (RE2 reads them the same way).
_SEARCH_RUN = r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+)*"
_ALNUM = r"[\p{L}\p{N}]+"
_CAPITALISED_RUN = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)*"
_NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\s\p{Z}]"
_WORD_RUN = r"[\p{L}\p{N}_]+"


def _search_tokens(text: str) -> str:
    return (f"list_filter(regexp_extract_all({text}, '{_SEARCH_RUN}'), "
            f"lambda t: regexp_full_match(t, '{_ALNUM}') AND NOT list_contains(sw, t))")


_PLOT_INDEX = f"""
stops AS (SELECT list(word) AS sw FROM stop_words),
plots AS (SELECT movie_id, summary FROM movie_plots WHERE summary IS NOT NULL),
plot_tokens AS (SELECT movie_id, {_search_tokens('lower(summary)')} AS tokens FROM plots, stops),
tf AS (SELECT movie_id, term, count(*) AS tf
       FROM (SELECT movie_id, unnest(tokens) AS term FROM plot_tokens) GROUP BY movie_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
corpus AS (SELECT count(*) AS n FROM plots),
idf AS (SELECT term, df, ln(n / df) AS idf FROM df, corpus),
post AS (SELECT movie_id, term, tf, idf, tf * idf AS weight FROM tf JOIN idf USING (term)),
norms AS (SELECT movie_id, count(*) AS n_terms, sqrt(sum(weight * weight)) AS norm FROM post GROUP BY movie_id),
titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM movie_meta GROUP BY movie_id),
n_lines AS (SELECT count(*) AS l FROM search_queries),
single_q AS (SELECT query_id, query FROM search_queries WHERE query_id <= 5),
multi_q AS (SELECT query_id, query FROM search_queries, n_lines WHERE query_id > l - 5)
"""

_SINGLE = """
single_hits AS (SELECT q.query_id, p.movie_id, p.weight AS score
                FROM single_q q JOIN post p ON p.term = lower(q.query)),
single_ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, movie_id) AS rank
                  FROM single_hits),
single_out AS (SELECT query_id, CAST(rank AS INTEGER) AS rank, movie_id,
                      coalesce(title, '[unknown]') AS title, score
               FROM single_ranked LEFT JOIN titles USING (movie_id) WHERE rank <= 10)
"""

_MULTI = f"""
qtok AS (SELECT query_id, unnest({_search_tokens('query')}) AS term FROM multi_q, stops),
qvec AS (SELECT query_id, term, count(*) AS count, count(*) * coalesce(any_value(idf), 0) AS weight
         FROM qtok LEFT JOIN idf USING (term) GROUP BY query_id, term),
qnorm AS (SELECT query_id, sqrt(sum(weight * weight)) AS qnorm FROM qvec GROUP BY query_id),
dots AS (SELECT q.query_id, p.movie_id, sum(q.weight * p.weight) AS dot
         FROM qvec q JOIN post p USING (term) GROUP BY q.query_id, p.movie_id),
cos AS (SELECT query_id, movie_id, dot / (qnorm * norm) AS score
        FROM dots JOIN qnorm USING (query_id) JOIN norms USING (movie_id)
        WHERE dot > 0 AND qnorm > 0 AND norm > 0),
multi_cand AS (SELECT q.query_id, n.movie_id, coalesce(c.score, 0.0) AS score
               FROM qnorm q JOIN norms n ON q.qnorm > 0 AND n.norm > 0
               LEFT JOIN cos c ON c.query_id = q.query_id AND c.movie_id = n.movie_id),
multi_ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, movie_id) AS rank
                 FROM multi_cand),
multi_out AS (SELECT query_id, CAST(rank AS INTEGER) AS rank, movie_id,
                     coalesce(title, '[unknown]') AS title, score
              FROM multi_ranked LEFT JOIN titles USING (movie_id) WHERE rank <= 10)
"""

PLOT_CORPUS_SIZE = "SELECT CAST(count(*) AS BIGINT) AS n_docs FROM movie_plots WHERE summary IS NOT NULL"

PLOT_INGEST = "SELECT movie_id, summary FROM movie_plots WHERE summary IS NOT NULL"

PLOT_SEARCH_TOKENS = f"WITH {_PLOT_INDEX} SELECT movie_id, tokens FROM plot_tokens"

PLOT_TERM_FREQUENCY = f"WITH {_PLOT_INDEX} SELECT movie_id, term, CAST(tf AS BIGINT) AS tf FROM tf"

PLOT_DOCUMENT_FREQUENCY = f"WITH {_PLOT_INDEX} SELECT term, CAST(df AS BIGINT) AS df FROM df"

PLOT_IDF = f"WITH {_PLOT_INDEX} SELECT term, CAST(df AS BIGINT) AS df, idf FROM idf"

PLOT_TFIDF_INDEX = f"""WITH {_PLOT_INDEX}
SELECT movie_id, term, CAST(tf AS BIGINT) AS tf, idf, weight FROM post"""

PLOT_DOCUMENT_NORMS = f"""WITH {_PLOT_INDEX}
SELECT movie_id, CAST(n_terms AS BIGINT) AS n_terms, norm FROM norms"""

PLOT_TOP_TERMS = f"""WITH {_PLOT_INDEX},
ranked AS (SELECT movie_id, term, weight,
                  row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 9) DESC, term) AS rank FROM post)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, term, weight FROM ranked WHERE rank <= 5"""

LATEST_MOVIE_TITLES = "SELECT movie_id, arg_max(title, line_no) AS title FROM movie_meta GROUP BY movie_id"

QUERY_LIST_KINDS = """WITH n_lines AS (SELECT count(*) AS l FROM search_queries)
SELECT query_id, 'single' AS kind, query FROM search_queries WHERE query_id <= 5
UNION ALL
SELECT query_id, 'multi' AS kind, query FROM search_queries, n_lines WHERE query_id > l - 5"""

SINGLE_TERM_SEARCH = f"WITH {_PLOT_INDEX}, {_SINGLE} SELECT * FROM single_out"

MULTI_TERM_QUERY_VECTORS = f"""WITH {_PLOT_INDEX}, {_MULTI}
SELECT query_id, term, CAST(count AS BIGINT) AS count, weight FROM qvec"""

MULTI_TERM_COSINE_SCORES = f"WITH {_PLOT_INDEX}, {_MULTI} SELECT query_id, movie_id, score FROM cos"

MULTI_TERM_SEARCH = f"WITH {_PLOT_INDEX}, {_MULTI} SELECT * FROM multi_out"

MULTI_TERM_SEARCH_BLOCKS = MULTI_TERM_SEARCH

SEARCH_RUN_ALL = f"""WITH {_PLOT_INDEX}, {_SINGLE}, {_MULTI}
SELECT 'single' AS kind, query_id, rank, movie_id, title, score FROM single_out
UNION ALL
SELECT 'multi' AS kind, query_id, rank, movie_id, title, score FROM multi_out"""

PLOT_TEXT_FILE_READ = """SELECT movie_id, split_part(replace(summary, chr(10), ' '), chr(9), 1) AS summary
FROM movie_plots WHERE summary IS NOT NULL"""

MOVIE_META_FILE_READ = LATEST_MOVIE_TITLES

PLOT_INDEX_INCREMENTAL = PLOT_TFIDF_INDEX

DUPLICATE_PLOTS = """WITH groups AS (
  SELECT summary, list_sort(list(DISTINCT movie_id)) AS movie_ids
  FROM movie_plots WHERE summary IS NOT NULL GROUP BY summary HAVING count(DISTINCT movie_id) >= 2)
SELECT movie_ids[1] AS group_id, movie_ids, CAST(len(movie_ids) AS BIGINT) AS n_movies FROM groups"""

SIMILAR_PLOTS = f"""WITH {_PLOT_INDEX},
unit AS (SELECT movie_id, term, weight / norm AS w FROM post JOIN norms USING (movie_id)
         WHERE norm > 0 AND weight > 0),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.w * b.w) AS score
          FROM unit a JOIN unit b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, similar_id) AS rank
           FROM pairs WHERE score > 0)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, score FROM ranked WHERE rank <= 10"""

# -- entities ---------------------------------------------------------------

_MENTIONS = f"""
stops AS (SELECT list(word) AS sw FROM stop_words),
runs AS (SELECT book_id, line_no, unnest(regexp_extract_all(line, '{_CAPITALISED_RUN}')) AS run FROM book_lines),
words AS (SELECT book_id, line_no, string_split(run, ' ') AS w,
                 list_position(list_transform(string_split(run, ' '), lambda x: list_contains(sw, lower(x))), false) AS first
          FROM runs, stops),
mentions AS (SELECT book_id, line_no, array_to_string(w[first:], ' ') AS entity FROM words WHERE first IS NOT NULL)
"""

ENTITY_MENTIONS = f"WITH {_MENTIONS} SELECT book_id, line_no, entity FROM mentions"

ENTITY_COUNTS = f"""WITH {_MENTIONS}
SELECT book_id, entity, CAST(count(*) AS BIGINT) AS mentions FROM mentions GROUP BY book_id, entity"""

ENTITY_TOP_BY_BOOK = f"""WITH {_MENTIONS},
c AS (SELECT book_id, entity, count(*) AS mentions FROM mentions GROUP BY book_id, entity),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY mentions DESC, entity) AS rank FROM c)
SELECT book_id, CAST(rank AS INTEGER) AS rank, entity, CAST(mentions AS BIGINT) AS mentions FROM r WHERE rank <= 10"""

ENTITY_TOP_CORPUS = f"""WITH {_MENTIONS},
c AS (SELECT entity, count(*) AS mentions FROM mentions GROUP BY entity),
r AS (SELECT *, row_number() OVER (ORDER BY mentions DESC, entity) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, entity, CAST(mentions AS BIGINT) AS mentions FROM r WHERE rank <= 10"""

ENTITY_COUNTS_STREAM = f"""WITH {_MENTIONS}
SELECT entity, CAST(count(*) AS BIGINT) AS mentions FROM mentions GROUP BY entity"""

ENTITY_TRUE_NAMES = rf"""WITH stops AS (SELECT word FROM stop_words),
words AS (SELECT unnest(regexp_extract_all(line, '\p{{L}}+')) AS w FROM book_lines),
ordinary AS (SELECT lower(w) AS word FROM words GROUP BY lower(w)
             HAVING count(*) FILTER (WHERE regexp_full_match(w, '\p{{Ll}}+'))
                    > count(*) FILTER (WHERE regexp_full_match(w, '\p{{Lu}}\p{{Ll}}+'))
             UNION SELECT word FROM stops),
runs AS (SELECT book_id, string_split(run, ' ') AS parts, n FROM (
    SELECT book_id, unnest(regexp_extract_all(line, '{_CAPITALISED_RUN}')) AS run, 1 AS n FROM book_lines)),
places AS (SELECT DISTINCT parts, unnest(range(1, len(parts) + 1)) AS i FROM runs),
kept AS (SELECT parts, min(i) AS first FROM places WHERE lower(parts[i]) NOT IN (SELECT word FROM ordinary) GROUP BY parts)
SELECT book_id, array_to_string(parts[first:], ' ') AS entity, CAST(sum(n) AS BIGINT) AS mentions
FROM runs JOIN kept USING (parts) GROUP BY ALL"""

BOOK_LINES_FILE_READ = "SELECT book_id, line_no, line FROM book_lines"

# -- friends ----------------------------------------------------------------

_EDGES = """
toks AS (SELECT user_id, trim(unnest(string_split(coalesce(friends, ''), ','))) AS tok FROM friend_lists),
edges AS (SELECT user_id, CAST(tok AS BIGINT) AS friend_id FROM toks
          WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL),
paths AS (SELECT a.user_id, a.friend_id AS via_id, b.friend_id AS candidate_id
          FROM edges a JOIN edges b ON b.user_id = a.friend_id),
mutual AS (SELECT user_id, candidate_id, count(*) AS mutual FROM paths GROUP BY user_id, candidate_id),
excluded AS (SELECT m.* FROM mutual m WHERE m.candidate_id <> m.user_id
             AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = m.user_id AND e.friend_id = m.candidate_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rank FROM excluded)
"""

FRIEND_EDGES = f"WITH {_EDGES} SELECT user_id, friend_id FROM edges"

FRIEND_LISTS_INGEST = f"""WITH {_EDGES},
users AS (SELECT DISTINCT user_id FROM friend_lists),
lists AS (SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id)
SELECT u.user_id, coalesce(l.friends, CAST([] AS BIGINT[])) AS friends FROM users u LEFT JOIN lists l USING (user_id)"""

FRIEND_TWO_HOP_PATHS = f"WITH {_EDGES} SELECT user_id, via_id, candidate_id FROM paths"

FRIEND_MUTUAL_COUNTS = f"""WITH {_EDGES}
SELECT user_id, candidate_id, CAST(mutual AS BIGINT) AS mutual FROM mutual"""

FRIEND_CANDIDATES_EXCLUDED = f"""WITH {_EDGES}
SELECT user_id, candidate_id, CAST(mutual AS BIGINT) AS mutual FROM excluded"""

FRIEND_RECOMMENDATIONS = f"""WITH {_EDGES}
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, CAST(mutual AS BIGINT) AS mutual
FROM ranked WHERE rank <= 10"""

FRIEND_RANKED_LISTS = f"""WITH {_EDGES},
users AS (SELECT DISTINCT user_id FROM mutual),
lists AS (SELECT user_id, list({{'candidate_id': candidate_id, 'mutual': CAST(mutual AS BIGINT)}}
                              ORDER BY mutual DESC, candidate_id) AS candidates
          FROM excluded GROUP BY user_id)
SELECT u.user_id, coalesce(l.candidates, CAST([] AS STRUCT(candidate_id BIGINT, mutual BIGINT)[])) AS candidates
FROM users u LEFT JOIN lists l USING (user_id)"""

_SAMPLE = """
eligible AS (SELECT DISTINCT e.user_id FROM edges e WHERE e.friend_id IN (SELECT user_id FROM edges)),
sample AS (SELECT user_id FROM eligible ORDER BY md5('567:' || CAST(user_id AS VARCHAR)), user_id LIMIT 10)
"""

FRIEND_SAMPLE_USERS = f"WITH {_EDGES}, {_SAMPLE} SELECT user_id FROM sample"

FRIEND_RECOMMENDATIONS_SAMPLED = f"""WITH {_EDGES}, {_SAMPLE}
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, CAST(mutual AS BIGINT) AS mutual
FROM ranked WHERE rank <= 10 AND user_id IN (SELECT user_id FROM sample)"""

FRIEND_ONE_WAY_LINKS = f"""WITH {_EDGES},
links AS (SELECT DISTINCT user_id, friend_id FROM edges WHERE user_id <> friend_id)
SELECT l.user_id, l.friend_id,
       l.friend_id IN (SELECT user_id FROM friend_lists) AS has_line
FROM links l
WHERE NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)"""

FRIEND_CIRCLES = f"""WITH {_EDGES},
listed AS (SELECT DISTINCT user_id, friend_id FROM edges WHERE user_id <> friend_id),
links AS (SELECT a.user_id, a.friend_id FROM listed a JOIN listed b ON a.user_id = b.friend_id AND a.friend_id = b.user_id),
sizes AS (SELECT user_id, count(*) AS friends FROM links GROUP BY user_id),
closed AS (SELECT a.user_id, count(*) // 2 AS triangles
           FROM links a JOIN links b ON b.user_id = a.friend_id
           JOIN links c ON c.user_id = b.friend_id AND c.friend_id = a.user_id
           GROUP BY a.user_id)
SELECT user_id, friends, coalesce(triangles, 0) AS triangles,
       CASE WHEN friends > 1 THEN coalesce(triangles, 0) / (friends * (friends - 1) / 2) ELSE 0 END AS closeness
FROM sizes LEFT JOIN closed USING (user_id)"""

FRIEND_COMPONENTS = f"""WITH RECURSIVE {_EDGES},
nodes AS (SELECT user_id AS node_id FROM friend_lists UNION SELECT friend_id FROM edges),
links AS (SELECT user_id AS a, friend_id AS b FROM edges UNION SELECT friend_id, user_id FROM edges),
reach(node_id, c) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT r.node_id, l.b FROM reach r JOIN links l ON l.a = r.c)
SELECT node_id, min(c) AS component_id FROM reach GROUP BY node_id"""

FRIEND_HOP_DISTANCE = f"""WITH {_EDGES},
h1 AS (SELECT DISTINCT user_id AS source_id, friend_id AS node_id FROM edges WHERE user_id BETWEEN 1000 AND 1015),
h2 AS (SELECT DISTINCT h.source_id, e.friend_id AS node_id FROM h1 h JOIN edges e ON e.user_id = h.node_id),
h3 AS (SELECT DISTINCT h.source_id, e.friend_id AS node_id FROM h2 h JOIN edges e ON e.user_id = h.node_id),
reach AS (SELECT source_id, node_id, 1 AS hops FROM h1 UNION ALL SELECT source_id, node_id, 2 FROM h2
          UNION ALL SELECT source_id, node_id, 3 FROM h3)
SELECT source_id, node_id, CAST(min(hops) AS INTEGER) AS hops FROM reach
WHERE node_id <> source_id GROUP BY source_id, node_id"""

# -- sms --------------------------------------------------------------------

_VALID = """
valid AS (SELECT msg_id, lower(trim(any_value(label))) AS label, any_value(text) AS text,
                 any_value(sender) AS sender, any_value(received_at) AS received_at
          FROM sms_messages
          WHERE label IS NOT NULL AND text IS NOT NULL AND lower(trim(label)) IN ('ham', 'spam')
            AND strpos(text, chr(9)) = 0
          GROUP BY msg_id),
split AS (SELECT msg_id, label,
                 CASE WHEN CAST(('0x' || substr(md5('567:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
                      THEN 'train' ELSE 'test' END AS split
          FROM valid)
"""

SMS_INGEST = f"WITH {_VALID} SELECT msg_id, label, text, sender, received_at FROM valid"

SMS_DEDUPE_UPSERT = SMS_INGEST

SMS_TRAIN_TEST_SPLIT = f"WITH {_VALID} SELECT msg_id, label, split FROM split"

SMS_CLASS_PRIORS = f"""WITH {_VALID},
c AS (SELECT label, count(*) AS n FROM split WHERE split = 'train' GROUP BY label)
SELECT label, CAST(n AS BIGINT) AS n, n / (SELECT sum(n) FROM c) AS prior FROM c"""

SMS_MESSAGE_TOKENS = f"""WITH {_VALID}, stops AS (SELECT list(word) AS sw FROM stop_words)
SELECT msg_id, label,
       list_filter(regexp_extract_all(regexp_replace(lower(text), '{_NOT_WORD_OR_SPACE}', '', 'g'), '{_WORD_RUN}'),
                   lambda t: NOT list_contains(sw, t)) AS tokens
FROM valid, stops"""

SENDER_SPAM_SHARE = f"""WITH {_VALID}
SELECT sender, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label = 'spam') AS BIGINT) AS n_spam,
       count(*) FILTER (WHERE label = 'spam') / count(*) AS share
FROM valid GROUP BY sender"""

SMS_LATE_ARRIVALS = """WITH one AS (SELECT msg_id, any_value(sent_at) AS sent_at, any_value(received_at) AS received_at
                    FROM sms_messages GROUP BY msg_id),
d AS (SELECT msg_id, sent_at, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay_s FROM one),
s AS (SELECT msg_id, delay_s,
             CASE WHEN sent_at IS NULL THEN 'no_sent_time' WHEN delay_s < -300 THEN 'future'
                  WHEN delay_s > 3600 THEN 'late' ELSE 'on_time' END AS status FROM d)
SELECT msg_id, status, delay_s FROM s WHERE status <> 'on_time'"""

SMS_HOURLY_LABEL_COUNTS_STREAM = """WITH l AS (
  SELECT DISTINCT msg_id, date_trunc('hour', received_at) AS window_start,
         CASE WHEN lower(trim(label)) IN ('ham', 'spam') THEN lower(trim(label)) ELSE 'invalid' END AS label
  FROM sms_messages)
SELECT window_start, label, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY window_start, label"""

SMS_TERM_SEARCH = f"""WITH stops AS (SELECT list(word) AS sw FROM stop_words),
docs AS (SELECT msg_id, any_value(text) AS text FROM sms_messages WHERE text IS NOT NULL GROUP BY msg_id),
toks AS (SELECT msg_id, unnest({_search_tokens('lower(text)')}) AS term FROM docs, stops),
tf AS (SELECT msg_id, term, count(*) AS tf FROM toks GROUP BY msg_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
post AS (SELECT msg_id, term, tf * ln((SELECT count(*) FROM docs) / df) AS weight FROM tf JOIN df USING (term)),
hits AS (SELECT q.query_id, p.msg_id, p.weight AS score FROM search_queries q JOIN post p ON p.term = lower(q.query)
         WHERE q.query_id <= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, msg_id) AS rank FROM hits)
SELECT query_id, CAST(rank AS INTEGER) AS rank, msg_id, score FROM r WHERE rank <= 10"""


# -- spam classifier ----------------------------------------------------------
# Token buckets: MurmurHash3 x86 32-bit with seed 42 over the token's UTF-8
# bytes, written out in 128-bit integers reduced modulo 2^32. Its published
# constants: c1 = 0xcc9e2d51, c2 = 0x1b873593, step 0xe6546b64, finalizer
# multipliers 0x85ebca6b and 0xc2b2ae35.

_M32 = "4294967296"


def _mul32(x: str, c: int) -> str:
    return f"((({x}) * {c}) % {_M32})"


def _rotl32(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {_M32})"


def _mix_k(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


_MIX_H = f"(({_rotl32('xor(h, ' + _mix_k('k') + ')', 13)} * 5 + {0xE6546B64}) % {_M32})"

_SMS_FEATURES = f"""
stops AS (SELECT list(word) AS sw FROM stop_words),
msg_tokens AS (
  SELECT msg_id, label,
         list_filter(regexp_extract_all(regexp_replace(lower(text), '{_NOT_WORD_OR_SPACE}', '', 'g'), '{_WORD_RUN}'),
                     lambda t: NOT list_contains(sw, t)) AS tokens
  FROM valid, stops),
tok_rows AS (SELECT msg_id, unnest(tokens) AS t FROM msg_tokens),
scorable AS (SELECT msg_id, any_value(text) AS text FROM sms_messages
             WHERE text IS NOT NULL AND strpos(text, chr(9)) = 0 GROUP BY msg_id),
all_tok_rows AS (
  SELECT msg_id,
         unnest(list_filter(regexp_extract_all(regexp_replace(lower(text), '{_NOT_WORD_OR_SPACE}', '', 'g'),
                                               '{_WORD_RUN}'),
                            lambda t: NOT list_contains(sw, t))) AS t
  FROM scorable, stops),
mm_bytes AS (
  SELECT t, octet_length(encode(t)) AS n,
         list_transform(range(octet_length(encode(t))),
                        lambda i: CAST(('0x' || substr(hex(encode(t)), 2 * i + 1, 2)) AS HUGEINT)) AS b
  FROM (SELECT DISTINCT t FROM all_tok_rows)),
mm_body AS (
  SELECT t, n, b,
         list_reduce(list_transform(range(n // 4),
                                    lambda i: b[4 * i + 1] + (b[4 * i + 2] << 8) + (b[4 * i + 3] << 16)
                                              + (b[4 * i + 4] << 24)),
                     lambda h, k: {_MIX_H}, CAST(42 AS HUGEINT)) AS h
  FROM mm_bytes),
mm_tail AS (
  SELECT t, n,
         CASE WHEN n % 4 > 0
              THEN xor(h, {_mix_k("coalesce(list_sum(list_transform(range(n % 4), lambda j: b[4 * (n // 4) + j + 1] << (8 * j))), 0)")})
              ELSE h END AS h
  FROM mm_body),
mm_f1 AS (SELECT t, xor(xor(h, n), xor(h, n) >> 16) AS h FROM mm_tail),
mm_f2 AS (SELECT t, {_mul32("h", 0x85EBCA6B)} AS h FROM mm_f1),
mm_f3 AS (SELECT t, {_mul32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mm_f2),
mm_f4 AS (SELECT t, xor(h, h >> 16) AS h FROM mm_f3),
buckets AS (SELECT t, CAST((((CASE WHEN h >= 2147483648 THEN h - {_M32} ELSE h END) % 100000) + 100000) % 100000
                           AS INTEGER) AS feature FROM mm_f4),
tf AS (SELECT msg_id, feature, CAST(count(*) AS DOUBLE) AS tf FROM tok_rows JOIN buckets USING (t)
       GROUP BY msg_id, feature),
n_msgs AS (SELECT count(*) AS m FROM valid),
bucket_df AS (SELECT feature, count(*) AS df FROM tf GROUP BY feature),
vals AS (SELECT msg_id, feature, tf * ln((m + 1.0) / (df + 1.0)) AS value
         FROM tf JOIN bucket_df USING (feature), n_msgs),
train_msgs AS (SELECT msg_id, label FROM split WHERE split = 'train'),
test_msgs AS (SELECT msg_id, label FROM split WHERE split = 'test'),
train_vals AS (SELECT msg_id, label, feature, value FROM vals JOIN train_msgs USING (msg_id)),
priors AS (SELECT label, count(*) AS n, count(*) / (SELECT count(*) FROM train_msgs) AS prior
           FROM train_msgs GROUP BY label),
stats AS (SELECT label, feature, sum(value) AS total, count(*) AS n FROM train_vals WHERE value > 0
          GROUP BY label, feature),
lik AS (SELECT label, feature, total / n AS likelihood FROM stats),
test_pos AS (SELECT msg_id, feature, value FROM vals JOIN test_msgs USING (msg_id) WHERE value > 0),
sums AS (SELECT p.msg_id, pr.label, sum(p.value * ln(coalesce(l.likelihood, 1e-9))) AS s
         FROM test_pos p CROSS JOIN priors pr
         LEFT JOIN lik l ON l.label = pr.label AND l.feature = p.feature
         GROUP BY p.msg_id, pr.label),
scores AS (SELECT t.msg_id, pr.label, ln(pr.prior) + coalesce(s.s, 0) AS score
           FROM test_msgs t CROSS JOIN priors pr LEFT JOIN sums s ON s.msg_id = t.msg_id AND s.label = pr.label),
pred AS (SELECT msg_id, arg_min(label, (-score, label)) AS prediction FROM scores GROUP BY msg_id),
pred_test AS (SELECT t.msg_id, t.label, p.prediction FROM test_msgs t JOIN pred p USING (msg_id)),
counts AS (SELECT count(*) FILTER (WHERE label = 'spam' AND prediction = 'spam') AS tp,
                  count(*) FILTER (WHERE label = 'ham' AND prediction = 'spam') AS fp,
                  count(*) FILTER (WHERE label = 'ham' AND prediction = 'ham') AS tn,
                  count(*) FILTER (WHERE label = 'spam' AND prediction = 'ham') AS fn,
                  count(*) FILTER (WHERE label = prediction) AS correct,
                  count(*) AS total FROM pred_test),
metrics AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                      CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM counts),
metrics2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                            ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM metrics)
"""

SMS_HASHED_TF = f"WITH {_VALID}, {_SMS_FEATURES} SELECT msg_id, feature, tf FROM tf"

SMS_TFIDF_FEATURES = f"WITH {_VALID}, {_SMS_FEATURES} SELECT msg_id, feature, value FROM vals"

SMS_CLASS_FEATURE_WEIGHTS = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT label, feature, sum(value) AS weight FROM train_vals GROUP BY label, feature"""

SMS_CLASS_TOTAL_WEIGHTS = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT p.label, coalesce((SELECT sum(value) FROM train_vals v WHERE v.label = p.label), 0.0) AS total
FROM priors p"""

SMS_CLASS_FEATURE_STATS = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT label, feature, total, CAST(n AS BIGINT) AS n FROM stats"""

SMS_FEATURE_LIKELIHOODS = f"WITH {_VALID}, {_SMS_FEATURES} SELECT label, feature, likelihood FROM lik"

SMS_CLASS_SCORES = f"WITH {_VALID}, {_SMS_FEATURES} SELECT msg_id, label, score FROM scores"

SMS_PREDICT_TEST = f"WITH {_VALID}, {_SMS_FEATURES} SELECT msg_id, label, prediction FROM pred_test"

SMS_ACCURACY = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT CAST(correct AS BIGINT) AS correct, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN NULL ELSE correct / total END AS accuracy FROM counts"""

SMS_CONFUSION_MATRIX = f"""WITH {_VALID}, {_SMS_FEATURES},
grid AS (SELECT a.l AS label, p.l AS prediction FROM (VALUES ('ham'), ('spam')) a(l), (VALUES ('ham'), ('spam')) p(l))
SELECT g.label, g.prediction,
       CAST((SELECT count(*) FROM pred_test t WHERE t.label = g.label AND t.prediction = g.prediction) AS BIGINT) AS n
FROM grid g"""

SMS_BINARY_METRICS = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       precision, recall, f1 FROM metrics2"""

SMS_PER_CLASS_ACCURACY = f"""WITH {_VALID}, {_SMS_FEATURES},
labels AS (SELECT * FROM (VALUES ('ham'), ('spam')) v(label))
SELECT l.label,
       CAST((SELECT count(*) FROM pred_test t WHERE t.label = l.label) AS BIGINT) AS total,
       CAST((SELECT count(*) FROM pred_test t WHERE t.label = l.label AND t.prediction = l.label) AS BIGINT) AS correct,
       coalesce((SELECT count(*) FILTER (WHERE t.prediction = l.label) / nullif(count(*), 0)
                 FROM pred_test t WHERE t.label = l.label), 0.0) AS accuracy
FROM labels l"""

SPAM_TRAIN_EVALUATE = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT CAST((SELECT count(*) FROM train_msgs) AS BIGINT) AS n_train, CAST(total AS BIGINT) AS n_test,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       CASE WHEN total = 0 THEN NULL ELSE correct / total END AS accuracy, precision, recall, f1
FROM metrics2"""

SPAM_MODEL_BUILD = f"""WITH {_VALID}, {_SMS_FEATURES}
SELECT l.label, p.prior, l.feature, l.likelihood FROM lik l JOIN priors p USING (label)
UNION ALL
SELECT label, prior, CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE) FROM priors"""

def all_reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}


SMS_PREDICT_ALL = f"""WITH {_VALID}, {_SMS_FEATURES},
all_tf AS (SELECT msg_id, feature, CAST(count(*) AS DOUBLE) AS tf FROM all_tok_rows JOIN buckets USING (t)
           GROUP BY msg_id, feature),
all_pos AS (SELECT msg_id, feature, tf * ln((m + 1.0) / (coalesce(df, 0) + 1.0)) AS value
            FROM all_tf LEFT JOIN bucket_df USING (feature), n_msgs),
all_sums AS (SELECT p.msg_id, pr.label, sum(p.value * ln(coalesce(l.likelihood, 1e-9))) AS s
             FROM (SELECT * FROM all_pos WHERE value > 0) p CROSS JOIN priors pr
             LEFT JOIN lik l ON l.label = pr.label AND l.feature = p.feature
             GROUP BY p.msg_id, pr.label),
all_scores AS (SELECT c.msg_id, pr.label, ln(pr.prior) + coalesce(s.s, 0) AS score
               FROM scorable c CROSS JOIN priors pr
               LEFT JOIN all_sums s ON s.msg_id = c.msg_id AND s.label = pr.label)
SELECT msg_id, arg_min(label, (-score, label)) AS prediction,
       max(score) FILTER (WHERE label = 'ham') AS ham_score,
       max(score) FILTER (WHERE label = 'spam') AS spam_score
FROM all_scores GROUP BY msg_id"""

SMS_SCORE_STREAM = SMS_PREDICT_ALL

SPAM_CROSS_VALIDATION = f"""WITH {_VALID}, {_SMS_FEATURES},
folds AS (SELECT msg_id, label,
                 CAST(('0x' || substr(md5('567:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS fold
          FROM valid),
cv_train AS (SELECT f.msg_id, f.label, k.k AS model FROM folds f, range(5) k(k) WHERE f.fold <> k.k),
cv_priors AS (SELECT model, label, count(*) / sum(count(*)) OVER (PARTITION BY model) AS prior
              FROM cv_train GROUP BY model, label),
cv_lik AS (SELECT t.model, t.label, v.feature, sum(v.value) / count(*) AS likelihood
           FROM cv_train t JOIN vals v USING (msg_id) WHERE v.value > 0 GROUP BY t.model, t.label, v.feature),
cv_sums AS (SELECT f.msg_id, pr.label, sum(v.value * ln(coalesce(l.likelihood, 1e-9))) AS s
            FROM folds f JOIN vals v USING (msg_id) JOIN cv_priors pr ON pr.model = f.fold
            LEFT JOIN cv_lik l ON l.model = f.fold AND l.label = pr.label AND l.feature = v.feature
            WHERE v.value > 0 GROUP BY f.msg_id, pr.label),
cv_scores AS (SELECT f.msg_id, f.fold, f.label AS actual, pr.label, ln(pr.prior) + coalesce(s.s, 0) AS score
              FROM folds f JOIN cv_priors pr ON pr.model = f.fold
              LEFT JOIN cv_sums s ON s.msg_id = f.msg_id AND s.label = pr.label),
cv_pred AS (SELECT msg_id, fold, any_value(actual) AS label, arg_min(label, (-score, label)) AS prediction
            FROM cv_scores GROUP BY msg_id, fold),
cv_counts AS (SELECT fold, count(*) AS n_test, count(*) FILTER (WHERE label = prediction) AS correct,
                     count(*) FILTER (WHERE label = 'spam' AND prediction = 'spam') AS tp,
                     count(*) FILTER (WHERE label = 'ham' AND prediction = 'spam') AS fp,
                     count(*) FILTER (WHERE label = 'spam' AND prediction = 'ham') AS fn
              FROM cv_pred GROUP BY fold),
cv_m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                   CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cv_counts)
SELECT CAST(fold AS INTEGER) AS fold, CAST(n_test AS BIGINT) AS n_test, correct / n_test AS accuracy,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM cv_m"""