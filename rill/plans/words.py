"""Text jobs: tokenizing, word counts (batch, running, windowed) and stream merges.

Tokens are split at every single space: leading and inner empty tokens are
kept, trailing ones dropped, an empty line gives one empty token and a line of
spaces only gives none.  Words are compared as exact code-point strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.text import space_tokens
from rill.operators import text, transforms, windows
from rill.session import use_utc
from rill.sources import queue
from rill.sources.tables import queue_messages, readings, text_lines

TEXT_TOPIC = "text"


def _queue_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return queue.topic_lines(queue_messages(spark, base_dir), TEXT_TOPIC)


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split into its space-separated tokens, one row per token."""
    t = text.tokenize(text_lines(spark, base_dir), "line", ["line_no"])
    return t.select("line_no", F.col("pos").cast("int").alias("pos"), "word")


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return text.word_counts(text_lines(spark, base_dir), "line")


def unified_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count job in its bounded form; ``rill.operators.text.word_counts``
    runs unchanged on a streaming read of the same lines."""
    return text.word_counts(text_lines(spark, base_dir), "line")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per word after every token, in line order."""
    return text.running_word_counts(text_lines(spark, base_dir), "line", "line_no")


def exactly_once_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state of the queue-to-queue word count: word, cnt and the published
    ``word_cnt`` message.  ``rill.streaming.jobs`` runs it as a resumable stream."""
    counts = text.word_counts(_queue_lines(spark, base_dir), "line")
    return counts.withColumn("message", F.concat(F.col("word"), F.lit("_"), F.col("cnt").cast("string")))


def tumbling_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5 s broker-time window over the queue's text topic."""
    use_utc(spark)
    return text.windowed_word_counts(_queue_lines(spark, base_dir), "line", F.col("timestamp"), "5 seconds")


def sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5 s window sliding every 2 s over the queue's text topic."""
    use_utc(spark)
    return text.windowed_word_counts(_queue_lines(spark, base_dir), "line", F.col("timestamp"),
                                     "5 seconds", "2 seconds")


def session_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per session (3 s gap) of each word's occurrences in broker time."""
    use_utc(spark)
    lines = _queue_lines(spark, base_dir)
    tokens = lines.select(F.unix_micros("timestamp").alias("_t"),
                          F.struct("partition", "offset").alias("_msg"),
                          F.posexplode(space_tokens("line")).alias("_pos", "word"))
    tokens = tokens.withColumn("_tie", F.struct("_msg", "_pos"))
    s = windows.sessions(tokens, ["word"], F.col("_t"), F.lit(3_000_000), "_tie")
    return s.select("word", F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros("_end").alias("window_end"), "cnt")


def union_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines and queue text messages merged into one stream, each value marked ``<>``."""
    lines = text_lines(spark, base_dir).select(F.lit("text_lines").alias("origin"), F.col("line"))
    msgs = _queue_lines(spark, base_dir).select(F.lit("queue").alias("origin"), F.col("line"))
    merged = transforms.union_streams(lines, msgs)
    return merged.select("origin", F.concat(F.col("line"), F.lit("<>")).alias("value"))


def co_map_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels and text lines mapped into one stream of strings."""
    return transforms.co_map(readings(spark, base_dir), text_lines(spark, base_dir),
                             F.concat(F.col("vc").cast("string"), F.lit("<")),
                             F.concat(F.col("line"), F.lit(">")), "reading", "text")


_TOKENS = """
WITH t AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
u AS (SELECT line_no, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM t)
"""

TOKENIZE_LINES_SQL = _TOKENS + "SELECT line_no, CAST(pos AS INTEGER) AS pos, word FROM u"

BATCH_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS cnt FROM u GROUP BY word"

UNIFIED_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL

RUNNING_WORD_COUNT_SQL = _TOKENS + """
SELECT line_no, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM u
"""

_QUEUE_TOKENS = """
WITH q AS (
  SELECT partition, "offset", epoch_us("timestamp") AS us, decode(value) AS line
  FROM queue_messages WHERE topic = 'text' AND value IS NOT NULL),
t AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM q),
u AS (SELECT partition, "offset", us, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM t)
"""

EXACTLY_ONCE_WORD_COUNT_SQL = _QUEUE_TOKENS + """
SELECT word, count(*) AS cnt, word || '_' || count(*) AS message FROM u GROUP BY word
"""

TUMBLING_WORD_COUNTS_SQL = _QUEUE_TOKENS + """
SELECT word, make_timestamp(us - us % 5000000) AS window_start, make_timestamp(us - us % 5000000 + 5000000)
       AS window_end, count(*) AS cnt
FROM u GROUP BY word, us - us % 5000000
"""

SLIDING_WORD_COUNTS_SQL = _QUEUE_TOKENS + """,
w AS (SELECT word, us - us % 2000000 - k * 2000000 AS s, us FROM u, (VALUES (0), (1), (2)) o(k))
SELECT word, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS cnt
FROM w WHERE us < s + 5000000 GROUP BY word, s
"""

SESSION_WORD_COUNTS_SQL = _QUEUE_TOKENS + """,
p AS (
  SELECT *, max(us) OVER (PARTITION BY word ORDER BY us, partition, "offset", pos
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM u),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR us > prev + 3000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY word ORDER BY us, partition, "offset", pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT word, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 3000000) AS window_end,
       count(*) AS cnt
FROM s GROUP BY word, sid
"""

UNION_STREAMS_SQL = """
SELECT 'text_lines' AS origin, line || '<>' AS value FROM text_lines
UNION ALL
SELECT 'queue', decode(value) || '<>' FROM queue_messages WHERE topic = 'text' AND value IS NOT NULL
"""

CO_MAP_STREAMS_SQL = """
SELECT 'reading' AS origin, vc::VARCHAR || '<' AS value FROM water_readings
UNION ALL
SELECT 'text', line || '>' FROM text_lines
"""
