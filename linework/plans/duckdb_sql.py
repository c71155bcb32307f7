"""Independent DuckDB statements of what the jobs compute, used to test them.

Each constant is one SELECT over the input tables registered as views under their own
names (``stock_lines``, ``report_files``, ``text_lines``, ``message_feed``), with the
DuckDB session time zone set to UTC. They parse the raw lines with DuckDB's own regex
engine (RE2) and ``strptime``, so they check the Spark parsing rather than repeat it.
"""

# Report lines parsed step by step: data lines, CSV fields, item key, count, event time.
PARSED_STOCK_LINES = r"""
WITH lines AS (
  SELECT line_seq, file_id, line_no, regexp_replace(line, '\r$', '') AS line FROM stock_lines
), data AS (
  SELECT * FROM lines WHERE regexp_matches(line, '[A-Za-z0-9_]{3}[0-9]{6}')
), recs AS (
  SELECT *,
    CASE WHEN regexp_full_match(line,
           '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
      THEN list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
             lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS fields
  FROM data
), parsed AS (
  SELECT *,
    CASE WHEN len(fields) >= 2 THEN fields[2] END AS item_id,
    CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(fields[1],
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2}([.,][0-9]+)?')
      THEN try_strptime(regexp_replace(regexp_extract(fields[1], '^[^.,]*'), 'T([0-9]):', 'T0\1:'),
                        '%Y-%m-%dT%H:%M:%S')
           + to_milliseconds(coalesce(TRY_CAST(
               rpad(substr(regexp_extract(fields[1], '[.,]([0-9]+)$', 1), 1, 3), 3, '0') AS INTEGER), 0))
    END AS event_time
  FROM recs
), valid AS (
  SELECT *, time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start
  FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL AND event_time IS NOT NULL
)
"""

FILTER_ID_LINES = PARSED_STOCK_LINES + "SELECT line_seq, file_id, line_no, line FROM data"

KEYED_RECORDS = PARSED_STOCK_LINES + (
    "SELECT line_seq, item_id, fields FROM parsed WHERE item_id IS NOT NULL"
)

VALID_QUANTITIES = PARSED_STOCK_LINES + (
    "SELECT line_seq, item_id, qty FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL"
)

VALID_EVENT_TIMES = PARSED_STOCK_LINES + (
    "SELECT line_seq, item_id, event_time FROM parsed "
    "WHERE item_id IS NOT NULL AND event_time IS NOT NULL"
)

MEAN_PER_ITEM_AND_WINDOW = PARSED_STOCK_LINES + """
SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       avg(qty::DOUBLE) AS mean_qty, count(*) AS n
FROM valid GROUP BY item_id, window_start
"""

PAIRWISE_MEAN_PER_ITEM_AND_WINDOW = PARSED_STOCK_LINES + """
SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       list_reduce(list(qty::FLOAT ORDER BY line_seq), lambda a, b: ((a + b) / 2)::FLOAT) AS pairwise_mean,
       count(*) AS n
FROM valid GROUP BY item_id, window_start
"""

SUM_PER_ITEM_AND_WINDOW = PARSED_STOCK_LINES + """
SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       sum(qty)::BIGINT AS total_qty, count(*) AS n
FROM valid GROUP BY item_id, window_start
"""

LATEST_PER_ITEM_AND_WINDOW = PARSED_STOCK_LINES + """
SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       qty, event_time, line_seq AS last_seq
FROM valid
QUALIFY row_number() OVER (PARTITION BY item_id, window_start
                           ORDER BY event_time DESC, line_seq DESC) = 1
"""

WINDOW_BOUNDS_PER_ITEM = PARSED_STOCK_LINES + """
SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       min(event_time) AS first_event_time,
       window_start + INTERVAL 30 DAY - INTERVAL 1 MILLISECOND AS last_instant,
       count(*) AS n
FROM valid GROUP BY item_id, window_start
"""

SUM_PER_ITEM = PARSED_STOCK_LINES + """
SELECT item_id, sum(qty)::BIGINT AS total_qty, count(*) AS n
FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL GROUP BY item_id
"""

LATEST_PER_ITEM_BY_ARRIVAL = PARSED_STOCK_LINES + """
SELECT item_id, arg_max(qty, line_seq) AS qty, max(line_seq) AS last_seq
FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL GROUP BY item_id
"""

LATEST_PER_ITEM_BY_EVENT_TIME = PARSED_STOCK_LINES + """
SELECT item_id, qty, event_time, line_seq AS last_seq FROM valid
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY event_time DESC, line_seq DESC) = 1
"""

LATEST_INVENTORY_LINES = PARSED_STOCK_LINES + """
SELECT item_id, arg_max(qty, line_seq) AS qty, item_id || ',' || arg_max(qty, line_seq)::VARCHAR AS report
FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL GROUP BY item_id
"""

KEYED_RECORD_LINES = PARSED_STOCK_LINES + """
SELECT line_seq, item_id, item_id || ': ' || array_to_string(fields, '|') AS report
FROM parsed WHERE item_id IS NOT NULL
"""

TIMED_RECORD_LINES = PARSED_STOCK_LINES + """
SELECT line_seq, item_id, event_time,
       item_id || ': ' || array_to_string(fields, '|') || ' ('
         || strftime(event_time, '%Y-%m-%d %H:%M:%S') || ' +0000 UTC)' AS report
FROM parsed WHERE item_id IS NOT NULL AND event_time IS NOT NULL
"""

TYPED_STOCK_ROWS = PARSED_STOCK_LINES + """
SELECT p.line_seq, p.file_id, p.line_no, p.item_id, p.fields[3] AS description,
       p.event_time, p.qty, f.received_at::TIMESTAMP AS received_at
FROM parsed p LEFT JOIN report_files f USING (file_id)
WHERE len(p.fields) >= 4 AND p.event_time IS NOT NULL AND p.qty IS NOT NULL
"""

REJECTED_LINES = PARSED_STOCK_LINES + """
SELECT line_seq, file_id, line_no, line,
  CASE WHEN fields IS NULL THEN 'malformed_csv'
       WHEN len(fields) < 4 THEN 'short_record'
       WHEN event_time IS NULL THEN 'bad_time'
       ELSE 'bad_qty' END AS reason
FROM parsed
WHERE fields IS NULL OR len(fields) < 4 OR event_time IS NULL OR qty IS NULL
"""

REJECTS_PER_FILE_AND_REASON = f"""
WITH rejects AS ({REJECTED_LINES})
SELECT r.file_id, r.reason, f.path, f.site, count(*) AS n
FROM rejects r LEFT JOIN report_files f USING (file_id)
GROUP BY r.file_id, r.reason, f.path, f.site
"""

RESENT_REPORT_FILES = r"""
WITH content AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE regexp_matches(line, '[A-Za-z0-9_]{3}[0-9]{6}')) AS data_lines,
         string_agg(line_no::VARCHAR || ':' || regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS body
  FROM stock_lines GROUP BY file_id
), files AS (
  SELECT c.*, f.path, f.received_at::TIMESTAMP AS received_at
  FROM content c JOIN report_files f USING (file_id) WHERE data_lines > 0
), firsts AS (
  SELECT body, arg_min(file_id, (received_at, file_id)) AS original_file_id FROM files GROUP BY body
)
SELECT f.file_id, o.file_id AS original_file_id, f.path, o.path AS original_path,
       f.received_at, o.received_at AS original_received_at, f.lines
FROM files f JOIN firsts USING (body) JOIN files o ON o.file_id = firsts.original_file_id
WHERE f.file_id <> firsts.original_file_id
"""

CSV_RECORDS = PARSED_STOCK_LINES + "SELECT line_seq, fields FROM parsed WHERE fields IS NOT NULL"

VALID_FLOAT_QUANTITIES = PARSED_STOCK_LINES + (
    "SELECT line_seq, item_id, qty::FLOAT AS qty FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL"
)

TIMED_RECORDS_IN_WINDOWS = PARSED_STOCK_LINES + """
SELECT line_seq, item_id, event_time,
       time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 30 DAY, event_time, TIMESTAMP '1970-01-01') + INTERVAL 30 DAY AS window_end
FROM parsed WHERE item_id IS NOT NULL AND event_time IS NOT NULL
"""

FIELDS_OF_RECORDS = PARSED_STOCK_LINES + """
SELECT line_seq, (i - 1)::INTEGER AS pos, fields[i] AS field
FROM (SELECT line_seq, fields, unnest(range(1, len(fields) + 1)) AS i FROM parsed WHERE fields IS NOT NULL)
"""

RENDERED_RECORDS = PARSED_STOCK_LINES + """
SELECT line_seq, item_id || ': ' || array_to_string(fields, '|') AS value
FROM parsed WHERE item_id IS NOT NULL
"""

LAST_ARRIVED_VALUES = PARSED_STOCK_LINES + """
SELECT item_id, arg_max(qty, line_seq) AS value, count(*) AS n
FROM parsed WHERE item_id IS NOT NULL AND qty IS NOT NULL GROUP BY item_id
"""

LATEST_INVENTORY_LINES_BY_EVENT_TIME = PARSED_STOCK_LINES + """
SELECT item_id, qty, event_time, item_id || ',' || qty::VARCHAR AS report FROM valid
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY event_time DESC, line_seq DESC) = 1
"""

ALL_REPORT_LINES = r"SELECT regexp_replace(line, '\r$', '') AS line FROM stock_lines"

DATA_LINES = PARSED_STOCK_LINES + "SELECT line FROM data"

REPORT_FILE_LINES = r"""
SELECT f.path, l.line_no, regexp_replace(l.line, '\r$', '') AS line
FROM stock_lines l JOIN report_files f USING (file_id)
"""

CURRENT_STOCK = PARSED_STOCK_LINES + """
SELECT item_id, qty, event_time, line_seq AS last_seq, file_id FROM valid
WHERE len(fields) >= 4
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY event_time DESC, line_seq DESC) = 1
"""

LATE_LINES_PER_FILE = PARSED_STOCK_LINES + """
SELECT p.file_id, f.path, f.site, count(*) AS valid_lines,
       count(*) FILTER (WHERE epoch_us(f.received_at::TIMESTAMP) - epoch_us(p.event_time) > 7 * 86400000000)
         AS late_lines,
       max(epoch_us(f.received_at::TIMESTAMP) - epoch_us(p.event_time)) AS max_lag_us
FROM parsed p LEFT JOIN report_files f USING (file_id)
WHERE len(p.fields) >= 4 AND p.event_time IS NOT NULL AND p.qty IS NOT NULL
GROUP BY p.file_id, f.path, f.site
"""

ITEM_KEY_SPELLINGS = PARSED_STOCK_LINES + """
SELECT item_id, upper(trim(item_id)) AS canonical_id,
       regexp_full_match(item_id, '[A-Z]{3}[0-9]{6}') AS is_canonical, count(*) AS lines
FROM parsed WHERE item_id IS NOT NULL GROUP BY item_id
"""

# ---------------------------------------------------------------- text lines

WORDS_OF_LINES = r"""
WITH t AS (
  SELECT text_id, line_no, regexp_replace(line, '\r$', '') AS line,
         regexp_extract_all(line, '[a-zA-Z]+(''[a-z])?', 0) AS ws
  FROM text_lines
)
"""

WORD_OCCURRENCES = WORDS_OF_LINES + """
SELECT text_id, line_no, i::INTEGER AS pos, ws[i + 1] AS word
FROM (SELECT text_id, line_no, ws, unnest(range(len(ws))) AS i FROM t)
"""

WORD_COUNTS = WORDS_OF_LINES + """
SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM t) GROUP BY word
"""

WORD_COUNTS_PER_TEXT = WORDS_OF_LINES + """
SELECT text_id, word, count(*) AS n
FROM (SELECT text_id, unnest(ws) AS word FROM t) GROUP BY text_id, word
"""


def _line_metrics(small: int, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return WORDS_OF_LINES + f"""
SELECT {keys}count(*) AS lines, coalesce(sum(strlen(line)), 0)::BIGINT AS bytes_sum,
       min(strlen(line))::BIGINT AS bytes_min, max(strlen(line))::BIGINT AS bytes_max,
       count(*) FILTER (WHERE regexp_full_match(line, '[\\t-\\r\\x{{85}}\\p{{Z}}]*')) AS blank_lines,
       coalesce(sum(len(ws)), 0)::BIGINT AS words,
       coalesce(sum(len(list_filter(ws, lambda w: length(w) < {small}))), 0)::BIGINT AS small_words
FROM t{group}
"""


LINE_METRICS = _line_metrics(9)
LINE_METRICS_PER_TEXT = _line_metrics(9, "text_id")

LINE_LENGTH_STATS = WORDS_OF_LINES + """
SELECT count(*) AS lines, coalesce(sum(strlen(line)), 0)::BIGINT AS bytes_sum,
       min(strlen(line))::BIGINT AS bytes_min, max(strlen(line))::BIGINT AS bytes_max
FROM t
"""

BLANK_LINE_COUNT = WORDS_OF_LINES + r"""
SELECT count(*) FILTER (WHERE regexp_full_match(line, '[\t-\r\x{85}\p{Z}]*')) AS blank_lines FROM t
"""

SMALL_WORD_COUNT = WORDS_OF_LINES + """
SELECT 9 AS n, coalesce(sum(len(list_filter(ws, lambda w: length(w) < 9))), 0)::BIGINT AS small_words FROM t
"""

JITTERED_LINE_TIMES = """
SELECT text_id, line_no,
       make_timestamp((1704069000000
         + ('0x' || substr(md5(text_id::VARCHAR || ':' || line_no::VARCHAR), 1, 8))::BIGINT % 7200000) * 1000)
         AS event_time
FROM text_lines
"""

HOURLY_WORD_COUNTS = f"""
WITH timed AS ({JITTERED_LINE_TIMES}),
words AS (
  SELECT time_bucket(INTERVAL 1 HOUR, j.event_time, TIMESTAMP '1970-01-01') AS window_start,
         unnest(regexp_extract_all(l.line, '[a-zA-Z]+(''[a-z])?', 0)) AS word
  FROM text_lines l JOIN timed j USING (text_id, line_no)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*) AS n
FROM words GROUP BY window_start, word
"""

# ---------------------------------------------------------------- message feed

DISTINCT_MESSAGES = """
WITH msgs AS (
  SELECT msg_id, event_time::TIMESTAMP AS event_time, body FROM message_feed
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_time) = 1
)
"""

MESSAGE_HOURLY_WORD_COUNTS = DISTINCT_MESSAGES + """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*) AS n
FROM (
  SELECT time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMP '1970-01-01') AS window_start,
         unnest(regexp_extract_all(body, '[a-zA-Z]+(''[a-z])?', 0)) AS word
  FROM msgs WHERE body IS NOT NULL
) GROUP BY window_start, word
"""

MESSAGE_HOURLY_LINE_METRICS = DISTINCT_MESSAGES + r"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE body IS NULL) AS deleted,
       count(*) FILTER (WHERE regexp_full_match(body, '[\t-\r\x{85}\p{Z}]*')) AS blank,
       coalesce(sum(strlen(body)), 0)::BIGINT AS bytes_sum,
       min(strlen(body))::BIGINT AS bytes_min, max(strlen(body))::BIGINT AS bytes_max,
       coalesce(sum(len(regexp_extract_all(body, '[a-zA-Z]+(''[a-z])?', 0))), 0)::BIGINT AS words,
       coalesce(sum(len(list_filter(regexp_extract_all(body, '[a-zA-Z]+(''[a-z])?', 0),
                                    lambda w: length(w) < 6))), 0)::BIGINT AS small_words
FROM msgs GROUP BY 1, 2
"""

WORD_COUNT_LINES = WORDS_OF_LINES + """
SELECT word, count(*) AS n, word || ': ' || count(*)::VARCHAR AS report
FROM (SELECT unnest(ws) AS word FROM t) GROUP BY word
"""

HOURLY_WORD_COUNT_LINES = f"""
WITH timed AS ({JITTERED_LINE_TIMES}),
words AS (
  SELECT time_bucket(INTERVAL 1 HOUR, j.event_time, TIMESTAMP '1970-01-01') AS window_start, j.event_time,
         unnest(regexp_extract_all(l.line, '[a-zA-Z]+(''[a-z])?', 0)) AS word
  FROM text_lines l JOIN timed j USING (text_id, line_no)
), counted AS (
  SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*) AS n,
         min(event_time) AS first_event_time
  FROM words GROUP BY window_start, word
)
SELECT window_start, window_end, word, n, first_event_time,
       strftime(first_event_time, '%H:%M:%S.%g') || '@[' || epoch_ms(window_start)::VARCHAR || ':'
         || epoch_ms(window_end)::VARCHAR || ') '
         || strftime(window_end - INTERVAL 1 MILLISECOND, '%H:%M:%S.%g') || ' ' || word || ': ' || n::VARCHAR
         AS report
FROM counted
"""

WORDS_PER_LINE = WORDS_OF_LINES + """
SELECT text_id, line_no, regexp_extract_all(line, '[a-zA-Z]+(''[a-z])?', 0) AS words,
       len(list_filter(regexp_extract_all(line, '[a-zA-Z]+(''[a-z])?', 0), lambda w: length(w) < 9))::INTEGER
         AS small_words
FROM t
"""

DISTINCTIVE_WORDS = WORDS_OF_LINES + """
, counts AS (SELECT text_id, word, count(*) AS n FROM (SELECT text_id, unnest(ws) AS word FROM t) GROUP BY text_id, word)
, weighed AS (
  SELECT text_id, word, n, count(*) OVER (PARTITION BY word) AS texts,
         (SELECT count(DISTINCT text_id) FROM counts) AS total
  FROM counts
)
SELECT text_id, row_number() OVER best AS rank, word, n, texts, n * ln(total / texts) AS weight
FROM weighed WHERE texts < total
WINDOW best AS (PARTITION BY text_id ORDER BY round(n * ln(total / texts), 6) DESC, word)
QUALIFY rank <= 20
"""

TRENDING_WORDS = f"""
WITH hourly AS ({MESSAGE_HOURLY_WORD_COUNTS}),
totals AS (SELECT window_start, sum(n)::HUGEINT AS total FROM hourly GROUP BY window_start),
periods AS (
  SELECT t.window_start, t.total, coalesce(sum(p.total), 0)::HUGEINT AS prior_total
  FROM totals t LEFT JOIN totals p
    ON p.window_start >= t.window_start - INTERVAL 24 HOUR AND p.window_start < t.window_start
  GROUP BY ALL
), rises AS (
  SELECT h.window_start, h.word, h.n, total, greatest(prior_total, 1) AS prior_total,
         coalesce((SELECT sum(p.n) FROM hourly p WHERE p.word = h.word
                   AND p.window_start >= h.window_start - INTERVAL 24 HOUR AND p.window_start < h.window_start), 0)::HUGEINT AS prior_n
  FROM hourly h JOIN periods USING (window_start)
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n * prior_total - prior_n * total DESC, word) AS rank,
       word, n, prior_n::BIGINT AS prior_n, (n * prior_total - prior_n * total)::DOUBLE / (total * prior_total)::DOUBLE AS rise
FROM rises WHERE n * prior_total > prior_n * total
QUALIFY rank <= 10
"""

# ---------------------------------------------------------------- stock and deliveries

TYPED_ROWS_WITH_SITES = PARSED_STOCK_LINES + """
, typed AS (
  SELECT v.*, fields[3] AS description, f.site, f.received_at::TIMESTAMP AS received_at
  FROM valid v JOIN report_files f USING (file_id) WHERE len(fields) >= 4
)
"""

STOCK_HISTORY = TYPED_ROWS_WITH_SITES + """
, applied AS (
  SELECT item_id, file_id, received_at, max((event_time, line_seq, qty, file_id)) AS newest
  FROM typed GROUP BY item_id, file_id, received_at
), states AS (
  SELECT item_id, file_id, received_at, max(newest) OVER (arrived ROWS UNBOUNDED PRECEDING) AS now,
         max(newest) OVER (arrived ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM applied WINDOW arrived AS (PARTITION BY item_id ORDER BY received_at, file_id)
)
SELECT item_id, file_id, received_at, before[3] AS prev_qty, now[3] AS qty,
       now[1] AS event_time, now[2] AS last_seq, now[4] AS source_file_id
FROM states
"""

STOCK_ON_HAND = TYPED_ROWS_WITH_SITES + """
SELECT item_id, sum(qty)::BIGINT AS total_qty, count(*) AS sites, min(event_time) AS oldest_count
FROM (SELECT * FROM typed
      QUALIFY row_number() OVER (PARTITION BY item_id, site ORDER BY event_time DESC, line_seq DESC) = 1)
GROUP BY item_id
"""

MONTHLY_STOCK_MOVEMENTS = TYPED_ROWS_WITH_SITES + """
, steps AS (
  SELECT *, lag(qty) OVER (PARTITION BY site, item_id ORDER BY event_time, line_seq) AS before FROM typed
)
SELECT site, item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       first(before ORDER BY event_time, line_seq) AS opening_qty,
       last(qty ORDER BY event_time, line_seq) AS closing_qty,
       coalesce(sum(qty::HUGEINT - before) FILTER (WHERE qty > before), 0)::BIGINT AS stock_in,
       coalesce(sum(before::HUGEINT - qty) FILTER (WHERE qty < before), 0)::BIGINT AS stock_out,
       count(*) AS n
FROM steps GROUP BY site, item_id, window_start
"""

RESTATED_MONTHLY_MEANS = TYPED_ROWS_WITH_SITES + """
, marked AS (SELECT *, received_at >= window_start + INTERVAL 37 DAY AS late FROM typed)
SELECT item_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
       avg(qty::DOUBLE) FILTER (WHERE NOT late) AS published_mean, count(*) FILTER (WHERE NOT late) AS published_n,
       avg(qty::DOUBLE) AS final_mean, count(*) AS final_n, count(DISTINCT file_id) FILTER (WHERE late) AS late_files
FROM marked GROUP BY item_id, window_start HAVING bool_or(late)
"""

ITEM_CATALOG = TYPED_ROWS_WITH_SITES + r"""
, coded AS (
  SELECT *, translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
         CASE WHEN NOT regexp_full_match(description, '[\t-\r\x{85}\p{Z}]*') THEN description END AS text
  FROM typed
)
SELECT code, arg_max(text, (event_time, line_seq)) FILTER (WHERE text IS NOT NULL) AS description,
       count(DISTINCT text) AS descriptions, count(DISTINCT item_id) AS spellings,
       min(event_time) AS first_counted, max(event_time) AS last_counted
FROM coded GROUP BY code
"""

SITE_DAILY_COMPLETENESS = f"""
WITH resent AS ({RESENT_REPORT_FILES}), found AS (
  SELECT f.site, f.received_at::TIMESTAMP::DATE AS arrival_day, f.file_id,
         (SELECT count(*) FROM stock_lines l WHERE l.file_id = f.file_id) AS lines,
         (SELECT count(*) FROM stock_lines l WHERE l.file_id = f.file_id
          AND regexp_matches(line, '[A-Za-z0-9_]{{3}}[0-9]{{6}}')) AS data_lines
  FROM report_files f
), calendar AS (
  SELECT site, unnest(generate_series(min(arrival_day), (SELECT max(arrival_day) FROM found), INTERVAL 1 DAY))::DATE AS arrival_day
  FROM found GROUP BY site
)
SELECT c.site, c.arrival_day, count(f.file_id) AS files, count(*) FILTER (WHERE lines = 0) AS empty_files,
       count(*) FILTER (WHERE data_lines = 0) AS no_data_files,
       count(*) FILTER (WHERE f.file_id IN (SELECT file_id FROM resent)) AS resent_files
FROM calendar c LEFT JOIN found f ON f.site IS NOT DISTINCT FROM c.site AND f.arrival_day = c.arrival_day
GROUP BY c.site, c.arrival_day
"""

TRANSFER_RECONCILIATION = """
WITH received AS (
  SELECT f.file_id, f.path, f.site, count(l.line) AS received_lines,
         md5(coalesce(string_agg(l.line || chr(10), '' ORDER BY l.line_no), '')) AS found
  FROM report_files f LEFT JOIN stock_lines l USING (file_id) GROUP BY ALL
), declared AS (
  SELECT * FROM file_manifests
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY sent_at DESC, manifest_id DESC) = 1
)
SELECT file_id, path, site, received_lines, line_count AS declared_lines,
       CASE WHEN received_lines IS NULL THEN 'missing' WHEN line_count IS NULL THEN 'undeclared'
            WHEN received_lines < line_count THEN 'truncated' WHEN received_lines > line_count THEN 'surplus'
            WHEN lower(md5) <> found THEN 'altered' ELSE 'complete' END AS status
FROM received FULL JOIN declared USING (file_id)
"""

LATEST_INVENTORY_FROM_FILES = PARSED_STOCK_LINES + """
, latest AS (
  SELECT p.item_id, p.qty, f.path FROM parsed p JOIN report_files f USING (file_id)
  WHERE item_id IS NOT NULL AND qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id
    ORDER BY date_trunc('milliseconds', f.received_at::TIMESTAMP) DESC, f.path DESC, p.line_no DESC) = 1
)
SELECT item_id, qty, path, item_id || ',' || qty::VARCHAR AS report FROM latest
"""

DELIVERY_BURSTS = """
WITH counts AS (SELECT file_id, count(*) AS lines FROM stock_lines GROUP BY file_id),
files AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER t >= INTERVAL 6 HOUR, TRUE)::INT AS opens
  FROM report_files LEFT JOIN counts USING (file_id) WINDOW t AS (PARTITION BY site ORDER BY received_at)
)
SELECT site, min(received_at)::TIMESTAMP AS burst_start, max(received_at)::TIMESTAMP AS burst_end,
       count(*) AS files, coalesce(sum(lines), 0)::BIGINT AS lines
FROM (SELECT *, sum(opens) OVER (PARTITION BY site ORDER BY received_at) AS burst FROM files) GROUP BY site, burst
"""

SILENT_SITES = """
WITH files AS (
  SELECT site, received_at, lead(received_at) OVER (PARTITION BY site ORDER BY received_at) AS next FROM report_files
)
SELECT site, received_at::TIMESTAMP AS last_file_at, (received_at + INTERVAL 48 HOUR)::TIMESTAMP AS alert_at, next::TIMESTAMP AS resumed_at
FROM files
WHERE coalesce(next, (SELECT max(received_at) FROM report_files)) > received_at + INTERVAL 48 HOUR
"""

EXPECTED_FILES = """
WITH sent AS (SELECT file_id, min(sent_at) AS announced_at FROM file_manifests GROUP BY file_id),
latest AS (SELECT greatest((SELECT max(sent_at) FROM file_manifests), (SELECT max(received_at) FROM report_files)) AS now)
SELECT file_id, site, announced_at::TIMESTAMP AS announced_at, received_at::TIMESTAMP AS received_at,
       CASE WHEN announced_at IS NULL THEN 'unannounced'
            WHEN received_at IS NULL THEN CASE WHEN announced_at + INTERVAL 1 HOUR < now THEN 'overdue' ELSE 'awaited' END
            WHEN received_at <= announced_at + INTERVAL 1 HOUR THEN 'on_time' ELSE 'late' END AS status
FROM sent FULL JOIN report_files USING (file_id), latest
"""

STOCKOUT_PERIODS = TYPED_ROWS_WITH_SITES + """
, counts AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY site, item_id, event_time ORDER BY line_seq DESC) = 1
), around AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY site, item_id, qty <= 0 ORDER BY event_time) AS run,
         lag(qty) OVER w AS before, lead(qty) OVER w AS after, lead(event_time) OVER w AS next
  FROM counts WINDOW w AS (PARTITION BY site, item_id ORDER BY event_time)
)
SELECT site, item_id, min(event_time) AS out_from, last(next ORDER BY event_time) AS back_at,
       first(before ORDER BY event_time) AS qty_before, last(after ORDER BY event_time) AS qty_after, count(*) AS counts
FROM around WHERE qty <= 0 GROUP BY site, item_id, run
"""

REORDER_LIST = TYPED_ROWS_WITH_SITES + """
, latest AS (SELECT max(received_at)::TIMESTAMP AS now FROM report_files), counts AS (
  SELECT site, item_id, event_time, line_seq, now, qty::HUGEINT AS qty, lag(qty::HUGEINT) OVER w AS before,
         row_number() OVER (PARTITION BY site, item_id ORDER BY event_time DESC, line_seq DESC) AS back
  FROM typed, latest WHERE event_time <= now WINDOW w AS (PARTITION BY site, item_id ORDER BY event_time, line_seq)
), items AS (
  SELECT item_id, sum(qty) FILTER (WHERE back = 1) AS on_hand,
         coalesce(sum(before - qty) FILTER (WHERE before > qty AND event_time > now - INTERVAL 90 DAY), 0) AS used
  FROM counts GROUP BY item_id
)
SELECT item_id, on_hand::BIGINT AS on_hand, used::BIGINT AS used, greatest(on_hand, 0) * 90::DOUBLE / used AS days_left
FROM items WHERE used > 0 AND greatest(on_hand, 0) * 90 <= used * 30
"""

PHRASE_PLACES = f"""
WITH words AS (SELECT text_id, line_no, pos, lower(word) AS word FROM ({WORD_OCCURRENCES})),
ahead AS (
  SELECT *, lead(word) OVER t AS second, lead(word, 2) OVER t AS third, lead(line_no) OVER t AS second_line, lead(line_no, 2) OVER t AS third_line
  FROM words WINDOW t AS (PARTITION BY text_id ORDER BY line_no, pos)
)
SELECT phrase, text_id, line_no, pos, CASE WHEN length(phrase) - length(replace(phrase, ' ', '')) = 1 THEN second_line ELSE third_line END AS end_line_no
FROM ahead JOIN (SELECT unnest(['hey nonny no', 'enter maren', 'the lantern''s low', 'of the']) AS phrase)
  ON phrase = word || ' ' || second OR phrase = word || ' ' || second || ' ' || third
"""

COLLOCATIONS = r"""
WITH split AS (
  SELECT regexp_extract_all(line, '[a-zA-Z]+(?:''[a-z])?') AS ws, string_split_regex(line, '[a-zA-Z]+(?:''[a-z])?') AS gaps FROM text_lines
), beside AS (
  SELECT lower(ws[i]) AS first, lower(ws[i + 1]) AS second, gaps[i + 1] AS gap
  FROM (SELECT *, unnest(range(1, len(ws))) AS i FROM split)
), pairs AS (
  SELECT first, second, count(*) AS n FROM beside
  WHERE regexp_full_match(gap, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') GROUP BY ALL
), cells AS (
  SELECT first, second, n, sum(n) OVER (PARTITION BY first)::DOUBLE AS r, sum(n) OVER (PARTITION BY second)::DOUBLE AS c, sum(n) OVER ()::DOUBLE AS t
  FROM pairs
), scored AS (
  SELECT first, second, n, r * c / t AS expected, round(2 * list_sum(list_transform(
    [[n, r * c], [r - n, r * (t - c)], [c - n, (t - r) * c], [t - r - c + n, (t - r) * (t - c)]],
    lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] * t / x[2]) ELSE 0 END)), 6) AS score
  FROM cells
)
SELECT * FROM scored WHERE n >= 5 AND n > expected AND score >= 10.83
"""

ITEMS_MOVING_TOGETHER = TYPED_ROWS_WITH_SITES + """
, levels AS (
  SELECT site, item_id, event_time::DATE AS day, arg_max(qty, (event_time, line_seq)) AS qty FROM typed GROUP BY ALL
), moves AS (
  SELECT site, item_id, day, sign(qty::HUGEINT - lag(qty) OVER (PARTITION BY site, item_id ORDER BY day)) AS move FROM levels
), pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n, count(*) FILTER (WHERE a.move = b.move) AS same
  FROM moves a JOIN moves b ON a.site IS NOT DISTINCT FROM b.site AND a.day = b.day AND a.item_id < b.item_id
  WHERE a.move <> 0 AND b.move <> 0 GROUP BY ALL
)
SELECT *, (2 * same - n) / sqrt(n) AS score FROM pairs WHERE 2 * same > n AND (2 * same - n) * (2 * same - n) >= 9 * n
"""

# Characters beyond ASCII become one byte each, because levenshtein counts bytes here.
RECOVERED_COUNTS = rf"""
WITH damaged AS (
  {PARSED_STOCK_LINES.replace("WHERE regexp_matches", "WHERE NOT regexp_matches")}
  SELECT line_seq, file_id, item_id AS written_id, event_time, qty, fields[3] AS description FROM valid WHERE len(fields) >= 4
), typed AS (
  {PARSED_STOCK_LINES} SELECT item_id, fields[3] AS description FROM valid WHERE len(fields) >= 4
), codes AS (
  SELECT DISTINCT translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
         translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM typed WHERE NOT regexp_full_match(description, '[\t-\r\x{{85}}\p{{Z}}]*')
), near AS (
  SELECT d.line_seq, c.code, levenshtein(c.code, regexp_replace(
           translate(trim(written_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^\x00-\x7F]', '?', 'g')) AS edits
  FROM damaged d JOIN codes c ON c.text = translate(d.description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHERE regexp_full_match(code, '[A-Z]{{3}}[0-9]{{6}}')
), nearest AS (
  SELECT line_seq, min(code) AS code, min(edits) AS edits
  FROM (SELECT * FROM near WHERE edits <= 3 QUALIFY rank() OVER (PARTITION BY line_seq ORDER BY edits) = 1)
  GROUP BY line_seq HAVING count(*) = 1
)
SELECT line_seq, file_id, written_id, event_time, qty, code, edits FROM damaged LEFT JOIN nearest USING (line_seq)
"""
