"""Benchmark decontamination: find test passages inside training documents and take them out.

Test items are cut into windows of ten consecutive words (an item of fewer
words is one window). The set of windows travels with the scan: every window
of every document is looked up by hash, and a hit is confirmed by its words,
in the row, so that documents are neither shuffled nor exploded. A test set
too large to travel is joined instead, with the same result.

Everything here is made of DataFrame functions. Null texts have no words,
documents keep all their columns, repeated rows each get their own result,
and an empty test set hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm import words as W
from comptoir.llm.rows import packed, unpacked

WINDOW = 10
#: Most distinct windows that travel with the scan as a set; about 5 MB.
SET_LIMIT = 50_000

_LEAKS = "array<struct<start:int,length:int,window:string>>"


def _window(ws: Column, start: Column, length: int) -> list[Column]:
    """The words of one window. Array slices would copy the whole document for each."""
    return [ws[start + k] for k in range(length)]


def _starts(ws: Column, length: int) -> Column:
    """Where windows of ``length`` words start, from 0."""
    return F.when(F.size(ws) >= length, F.sequence(F.lit(0), F.size(ws) - length)).otherwise(
        F.array().cast("array<int>"))


def _described(ws: Column, starts: Column, length: int) -> Column:
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"),
        F.concat_ws(" ", *_window(ws, i, length)).alias("window"))).cast(_LEAKS)


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, length, window, ticket) of the test items; ticket is the window's hash."""
    def cut(ws: Column) -> Column:
        whole = [F.when(F.size(ws) == n, _described(ws, _starts(ws, n), n)) for n in range(1, window)]
        return F.coalesce(*whole, _described(ws, _starts(ws, window), window))

    return (benchmark.select("item_id", F.inline(W.with_value(W.words(F.col("text")), cut)))
            .select("item_id", "length", "window",
                    F.xxhash64(F.split("window", " ")).alias("ticket")).distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               set_limit: int = SET_LIMIT) -> DataFrame:
    """``docs`` with ``n_words`` and ``leaks``: (start, length, window) of every test window in the text."""
    return unpacked(_scanned(docs, benchmark, window, set_limit), "n_words", "leaks")


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, set_limit: int = SET_LIMIT) -> DataFrame:
    """(doc, n_words, leaks) for each row of ``docs``."""
    distinct = item_windows(benchmark, window).select("length", "window", "ticket").distinct()
    known = distinct.limit(set_limit + 1).collect()
    if len(known) > set_limit:
        return _join_leaks(docs, distinct, window)
    leaks = [_lookup(length, [r for r in known if r["length"] == length])
             for length in sorted({r["length"] for r in known})]
    leaks = f"cast(concat({', '.join(leaks)}) as {_LEAKS})" if leaks else f"cast(array() as {_LEAKS})"
    # The set is written as SQL text: a literal object for each of its members would take seconds to make.
    scan = F.expr("transform(array(doc_words), ws -> "
                  f"named_struct('n_words', cast(size(ws) as long), 'leaks', {leaks}))[0]")
    return (packed(docs).withColumn("doc_words", W.words(F.col("doc.text")))
            .select("doc", scan.alias("found")).select("doc", "found.n_words", "found.leaks"))


def _lookup(length: int, known: list) -> str:
    """SQL for the windows of ``length`` words in ``ws`` whose hash and whose words are among the ``known``.

    Windows hold word characters and single blanks only, so they need no escaping.
    """
    window = ", ".join(f"ws[i + {k}]" for k in range(length))
    tickets = ", ".join(f"{r['ticket']}L" for r in known)
    texts = ", ".join(f"'{r['window']}'" for r in known)
    starts = f"if(size(ws) < {length}, cast(array() as array<int>), sequence(0, size(ws) - {length}))"
    return (f"filter(transform(filter({starts}, i -> xxhash64({window}) in ({tickets})), "
            f"i -> named_struct('start', i, 'length', {length}, 'window', concat_ws(' ', {window}))), "
            f"x -> x.window in ({texts}))")


def _join_leaks(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """The same result for a test set of any size: document windows meet test windows in a join.

    Leaks depend on the text alone, so they are found once per distinct text
    and brought back by its digest.
    """
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # ``window`` values at most
    cut = lambda ws: F.concat(*[_described(ws, _starts(ws, n), n) for n in lengths])
    found = (docs.select(digest(F.col("text")).alias("digest"), "text").dropDuplicates(["digest"])
             .select("digest", F.inline(W.with_value(W.words(F.col("text")), cut)))
             .join(windows.select("window").distinct(), "window")
             .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "length", "window"))).alias("leaks")))
    return (packed(docs).join(found, digest(F.col("doc.text")) == F.col("digest"), "left")
            .select("doc", F.size(W.words(F.col("doc.text"))).cast("long").alias("n_words"),
                    F.coalesce("leaks", F.array().cast(_LEAKS)).alias("leaks")))


def words_hit(leaks: Column) -> Column:
    """Number of different words that lie inside any of the ``leaks``."""
    step = lambda seen, x: F.struct(
        F.greatest(seen["end"], x["start"] + x["length"]).alias("end"),
        (seen["hit"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(seen["end"], x["start"])))
        .alias("hit"))
    return F.aggregate(F.array_sort(leaks), F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")), step,
                       lambda seen: seen["hit"]).cast("long")


def remove_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a test window."""
    return unpacked(_scanned(docs, benchmark, **options).where(F.size("leaks") == 0))


def remove_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with the words of test windows cut out of the text, each with what stands before it."""
    pieces = F.split("doc.text", f"(?<={W.IN_WORD})(?={W.BETWEEN_WORDS})")  # what stands before a word, and the word
    covered = lambda i: F.exists("leaks", lambda x: (i >= x["start"]) & (i < x["start"] + x["length"]))
    rest = F.array_join(F.filter(pieces, lambda _, i: ~covered(i)), "")
    text = F.when(F.size("leaks") > 0, rest).otherwise(F.col("doc.text"))
    return unpacked(_scanned(docs, benchmark, **options).withColumn("doc", F.col("doc").withField("text", text)))


def leaked_items(windows: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Sorted ids of the test items behind each distinct array ``leaked`` of window texts."""
    return (windows.select("leaked").where(F.size("leaked") > 0).distinct()
            .select("leaked", F.explode("leaked").alias("window"))
            .join(item_windows(benchmark, window).select("window", "item_id").distinct(), "window")
            .groupBy("leaked").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
