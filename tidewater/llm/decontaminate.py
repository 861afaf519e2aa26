"""Finding benchmark questions in documents, also with changed numbers, names and units."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import bound

#: Marks in front of a number, a name, a unit and a capitalised word that starts a sentence.
NUMBER, NAME, UNIT, START = "\x01", "\x02", "\x03", "\x04"
#: Whether sentence starts count as names: texts are compared in each of these readings.
READINGS = (False, True)
#: Units that are recognised after a number.
UNITS = ("km cm mm m miles mile feet ft inches kg g mg tonnes tons lb pounds litres liters l ml hours hour h minutes minute min "
         "seconds s days day weeks months years percent dollars dollar euros euro cents usd eur mph kmh kw mb gb").split()
#: Words in a window. Shorter items are one window of their whole length.
WINDOW = 8
#: Words of the shortest items that are looked for.
SHORTEST = 3
#: Words other than slots that a window must hold to be looked up, if its item has such a window.
LEAST_WORDS = 4


def marked_words(text: Column) -> Column:
    """Lower-case words of a text, with a mark in front of each number, name, unit and sentence start.

    Names are capitalised words inside a sentence. Punctuation is ignored.
    """
    names = F.regexp_replace(text, r"(?<=[\p{Ll}\d,;:] )(?=\p{Lu})", NAME)
    t = F.lower(F.regexp_replace(names, r"(?<![\p{L}\d_\x02])(?=\p{Lu})", START))
    joined = F.regexp_replace(t, r"(?<=\d)[.,:/](?=\d)", "_")
    numbers = F.regexp_replace(joined, r"(?<![\p{L}\d_\x02])(?=\d)", NUMBER)
    units = F.regexp_replace(numbers, rf"(\x01[\d_]+)[ -]?(?=(?:{'|'.join(UNITS)})\b)", f"$1 {UNIT}")
    return F.array_remove(F.split(F.when(t.rlike(r"\d"), units).otherwise(t), r"[^\p{L}\d_\x01-\x04]+"), "")


def _read(word: Column, starts: bool) -> Column:
    """The word as a name or as a plain word, if it starts a sentence."""
    bare = F.substring(word, 2, 1 << 30)
    return F.when(F.ascii(word) == ord(START), F.concat(F.lit(NAME), bare) if starts else bare).otherwise(word)


def _is_slot(word: Column, starts: bool = False) -> Column:
    return F.ascii(word) < ord(START) + starts


def _windows(texts: DataFrame, words: Column, length: int) -> DataFrame:
    """``texts`` for each window of their ``words``: at, reading and window, a hash of its template, in which slots keep their type only."""
    def joined(step: int):  # hashes of more words, from pairs that lie `step` words apart
        return lambda h: F.zip_with(F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))

    def hashes(template: Column) -> Column:
        span = 1
        while span < length:
            step = min(span, length - span)
            template, span = bound(template, joined(step)), span + step
        return template

    def template(words: Column, starts: bool) -> Column:
        kind = lambda w: F.when(F.ascii(w) == ord(START), F.lit(NAME) if starts else F.substring(w, 2, 1 << 30))
        return F.transform(words, lambda w: F.xxhash64(F.when(F.ascii(w) < ord(START), F.substring(w, 1, 1)).otherwise(F.coalesce(kind(w), w))))

    def readings(words: Column) -> Column:  # a window without a sentence start is the same in all of them, and listed once
        first, *others = [hashes(template(words, starts)) for starts in READINGS]
        every = bound(first, lambda f: F.array(f, *[F.zip_with(f, other, lambda a, b: F.when(a != b, b)) for other in others]))
        return F.when(F.size(words) >= length, every)

    kept = [c for c in texts.columns if c != "text"]
    return (texts.select(*kept, F.posexplode(bound(words, readings)).alias("reading", "hashes"))
            .select(*kept, "reading", F.posexplode("hashes").alias("at", "window")).filter("window is not null")
            .select(*kept, "at", "reading", "window"))


def _known(items: DataFrame, lengths: list[int]) -> DataFrame:
    """(item_id, item_at, n_words, window): windows with ``LEAST_WORDS`` words that are no slots, or else an item's best ones."""
    size = F.size("words")
    every = reduce(DataFrame.union, [_windows(items.filter(size >= WINDOW if n == WINDOW else size == n), F.col("words"), n) for n in lengths])
    part = F.slice("words", F.col("at") + 1, F.least(size, F.lit(WINDOW)))
    plain = lambda starts: F.size(F.filter(part, lambda w: ~_is_slot(w, starts)))
    counts = F.array(*[plain(starts) for starts in READINGS])
    best = F.max("plain").over(Window.partitionBy("item_id"))
    return (every.withColumn("plain", F.get(counts, F.col("reading"))).withColumn("best", best)
            .filter(F.col("plain") >= F.least("best", F.lit(LEAST_WORDS)))
            .select("item_id", F.col("at").alias("item_at"), size.alias("n_words"), "window"))


def _compared(pairs: Column, length: Column, starts: bool) -> Column:
    """(n_windows, n_changed) of an item's words and those beside them; n_changed is NULL if slots are inconsistent."""
    def same(p: Column) -> Column:
        a, b = _read(p.a, starts), _read(p.b, starts)
        bare = lambda w: F.regexp_replace(w, r"^[\x01-\x04]", "")
        return F.coalesce((bare(a) == bare(b)) | (_is_slot(a) & (F.ascii(a) == F.ascii(b))), F.lit(False))

    def step(state: Column, p: Column) -> Column:
        run = F.when(same(p), state.run + 1).otherwise(0)
        full = run >= length
        return F.struct((state.at + 1).alias("at"), run.alias("run"), (state.n + full.cast("int")).alias("n"),
                        F.when(full & (state.n == 0), state.at - length + 1).otherwise(state.begin).alias("begin"),
                        F.when(full, state.at + 1).otherwise(state.end).alias("end"))

    def changes(s: Column) -> Column:
        one_to_one = (F.size(s) == F.size(F.array_distinct(F.transform(s, lambda p: p.a)))) & (F.size(s) == F.size(F.array_distinct(F.transform(s, lambda p: p.b))))
        return F.when(one_to_one, F.size(F.filter(s, lambda p: p.a != p.b)))

    def judged(found: Column) -> Column:
        read = F.transform(F.slice(pairs, found.begin + 1, found.end - found.begin), lambda p: F.struct(_read(p.a, starts).alias("a"), _read(p.b, starts).alias("b")))
        slots = F.array_distinct(F.filter(read, lambda p: _is_slot(p.a) & _is_slot(p.b)))
        return F.struct(found.n.alias("n_windows"), bound(slots, changes).alias("n_changed"))

    start = F.struct(*[F.lit(0).alias(name) for name in ("at", "run", "n", "begin", "end")])
    return bound(F.aggregate(pairs, start, step), judged)


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    Windows of eight words are looked up as templates, with typed slots for numbers, names and
    units. Where one is found, the whole item is compared with the words at that place. The
    place counts if half of the item's windows agree or 13 words in a row do, and if the slots
    are consistent: equal values in the item stand for equal values in the document and
    different ones for different ones. So a question whose numbers were replaced is found, and a
    text that merely shares its form with one is not. A capitalised word at the start of a
    sentence is read both as a name and as a plain word.

    Items of three to seven words are one window. Items with fewer than ``LEAST_WORDS`` words
    besides slots must agree in every value.

    Returns doc_id, item_id, n_windows (matched), share (of the item's windows), n_changed
    (slots with another value). Texts that are NULL, empty or under three words match nothing;
    repeated rows give one pair. The item windows are broadcast up to ``max_broadcast_rows`` and
    joined by a shuffle beyond.
    """
    words = marked_words(F.col("text"))
    docs = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct().select("item_id", words.alias("words"))
    short = items.select(F.size("words").alias("n")).filter(F.col("n").between(SHORTEST, WINDOW - 1)).distinct().collect()
    lengths = [WINDOW, *sorted(row.n for row in short)]
    known = _known(items, lengths)
    if known.count() <= max_broadcast_rows:
        known = F.broadcast(known)
    places = reduce(DataFrame.union, [
        _windows(docs, words, n).join(known.filter(F.col("n_words") >= n if n == WINDOW else F.col("n_words") == n), "window")
        .select("doc_id", F.struct("item_id", "n_words", (F.col("at") - F.col("item_at")).alias("shift")).alias("place")) for n in lengths])
    by_doc = places.distinct().groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    skipped = F.greatest(F.lit(0), -F.col("place.shift"))
    beside = (docs.join(by_doc, "doc_id").select("doc_id", words.alias("words"), "places").select("doc_id", "words", F.explode("places").alias("place"))
              .select("doc_id", "place.item_id", "place.n_words", skipped.alias("skipped"),
                      F.slice("words", F.col("place.shift") + skipped + 1, F.col("place.n_words") - skipped).alias("beside")))
    pairs = F.zip_with(F.slice("words", F.col("skipped") + 1, F.col("n_words")), "beside", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    length = F.least("n_words", F.lit(WINDOW))
    plain = F.size(F.filter("words", lambda w: ~_is_slot(w)))
    compared = (beside.join(items.withColumn("n_words", F.size("words")), ["item_id", "n_words"])
                .select("doc_id", "item_id", (F.col("n_words") - length + 1).alias("size"), (plain < LEAST_WORDS).alias("exact"),
                        F.explode(bound(pairs, lambda p: F.array(*[_compared(p, length, starts) for starts in READINGS]))).alias("c"))
                .select("doc_id", "item_id", "size", "exact", "c.*"))
    return (compared.filter((F.col("n_windows") > 0) & ((2 * F.col("n_windows") >= F.col("size")) | (F.col("n_windows") >= 13 - WINDOW + 1)))
            .filter(F.col("n_changed").isNotNull() & (~F.col("exact") | (F.col("n_changed") == 0)))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.col("n_windows").cast("long")).alias("n_windows"), F.max(F.col("n_windows") / F.col("size")).alias("share"),
                 F.min(F.col("n_changed").cast("long")).alias("n_changed")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
