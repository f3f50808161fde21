"""Personal data in texts: fixed patterns, and identifiers found by the words before them.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They are also
seeds: the two words before them are candidate patterns. Patterns and the values they
introduce form a graph whose two sides are scored in turn. A pattern is as good as the share
of its occurrences in all texts that introduce a likely identifier, and a value is as likely
as its patterns are good. Numbers of unknown form that score high are reported wherever they
stand, and whatever follows a pattern that scores high is reported there, digits or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import SPACE_CLASS, keep, let, words
from tessera.sources.tables import read_dataset_table

# Leftmost non-overlapping matches of a kind. Possessive quantifiers and the checks before a
# run keep the search linear in long runs of the same characters; "\G" is the end of the
# previous match, where a run may go on. "needs" is a cheap test that every match passes.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = {
    "email": (
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value, digits: F.lit(True),
    ),
    "ip": (
        ".",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value, digits: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    "card": (
        "",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        lambda value, digits: F.call_function("luhn_check", digits),
    ),
    "phone": (
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: F.length(digits).between(9, 15),
    ),
}
#: Words with five digits or more, which may be identifiers wherever they stand.
_CANDIDATE = r"(?<![^\x20\x09-\x0D])(?:[^0-9\x20\x09-\x0D]*+[0-9]){5}[^\x20\x09-\x0D]*+"
#: Number groups side by side, as in "(202) 555-0143", and the mark that may end the last.
_GROUP = r"[(+.-]*+[0-9][0-9()+./-]*+(?=[,;:!?]*+(?:[\x20\x09-\x0D]|$))"
_GROUPS = rf"(?<![^\x20\x09-\x0D]){_GROUP}(?:[\x20\x09]++{_GROUP})++[^\x20\x09-\x0D]*+"
#: About 4,000 characters, up to white space that no value and no row of number groups goes across.
_BORDER = r"(?=[\x20\x09][^\x20\x09-\x0D0-9()+./-]|[\x0A-\x0D][^\x20\x09-\x0D])"
_PIECE = rf"(?s).{{4000,}}?(?:{_BORDER}|\z)|.+"
_SLOTS = 1 << 17
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _pieces(text: Column) -> Column:
    """``text`` in pieces, so that the time to search it grows with its length and not faster.

    Each piece has ``text``, which begins with the last two words before it (``lead``
    characters) as context, and ``at``, which added to a place in the piece gives the place in
    the whole.
    """
    def lead(parts: Column, i: Column) -> Column:
        before = F.reverse(F.concat(F.coalesce(F.get(parts, i - 2), F.lit("")), F.get(parts, i - 1)))
        last = r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)?)"
        return F.coalesce(F.reverse(F.regexp_extract(before, last, 1)), F.lit(""))

    def place(parts: Column) -> Column:
        ends = F.aggregate(
            parts, F.array(F.lit(0)).cast("array<int>"), lambda ends, p: F.array_append(ends, F.element_at(ends, -1) + F.length(p))
        )
        return let(ends, lambda starts: F.transform(parts, lambda p, i: let(lead(parts, i), lambda words_before: F.struct(
            (F.get(starts, i) - F.length(words_before)).alias("at"), F.length(words_before).alias("lead"),
            F.concat(words_before, p).alias("text"),
        ))))

    return let(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), place)


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches of ``pattern`` with their places in code points, the end exclusive."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["hit"].alias("value")
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).cast(_SPAN).alias("spans"))

    return F.aggregate(F.filter(pieces, lambda p: p["hit"].isNotNull()), empty, add, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, by start and then kind. Null texts have none.

    Kinds are searched on their own, so spans of different kinds may overlap. A match that
    fails its kind's check (range, length, check digit) is dropped and not tried again.
    """
    found = []
    for rank, (kind, (needs, pattern, valid)) in enumerate(KINDS.items()):
        possible = text.contains(needs) & (F.lit(True) if kind == "email" else text.rlike("[0-9]"))
        hits = _valid(_matches(text, pattern, kind, rank), valid)
        found.append(F.when(possible, hits).otherwise(F.array().cast(_SPAN)))
    return F.sort_array(F.concat(*found))


def _valid(spans: Column, check) -> Column:
    return F.filter(spans, lambda s: check(s["value"], F.regexp_replace(s["value"], "[^0-9]", "")))


def _context(text: Column, start: Column) -> Column:
    """Hash of the two whole words before the word in which ``start`` lies, null without them.

    The words are sought backwards from ``start``, first near it, then in all that precedes.
    """
    backwards = lambda width: F.reverse(F.substring(text, F.greatest(start - width + 1, F.lit(1)), F.least(start, width)))
    pattern = r"^[^\x20\x09-\x0D]*+[\x20\x09-\x0D]++([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++([^\x20\x09-\x0D]++)"

    def pair(before: Column, end: str) -> Column:
        second, first = (F.reverse(F.regexp_extract(before, pattern + end, n)) for n in (1, 2))
        return F.when(first != "", F.xxhash64(F.lower(first), F.lower(second)))

    near = pair(backwards(F.lit(100)), r"(?=[\x20\x09-\x0D])")
    return F.coalesce(near, pair(backwards(start), ""))


def _maybe_in(contexts: DataFrame) -> Column:
    """Whether ``context`` may be one of ``contexts``: true for all of them and few others.

    Looks up one bit per context in a table of 1 MB, so that few others are shuffled.
    """
    slot, bit = F.shiftright("context", 6).bitwiseAND(F.lit(_SLOTS - 1)), F.col("context").bitwiseAND(F.lit(63)).cast("int")
    bits = contexts.groupBy(slot.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    table = contexts.sparkSession.range(_SLOTS).join(bits, "id", "left").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))), lambda x: x["bits"])
    )
    return F.call_function("shiftright", F.get(table.scalar(), slot.cast("int")), bit).bitwiseAND(F.lit(1)) == 1


def _scores(seen: DataFrame, texts: DataFrame, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Unknown values and patterns, with ``score`` from 0 to 1 and ``kind``, scored along the graph.

    ``seen`` has a row per occurrence: context, value and kind (null if unknown). Contexts
    with three different seeds are patterns; how often those occur in ``texts`` is counted
    over all words, so common words score low.
    """
    edges = seen.groupBy("context", "value").agg(F.count("*").alias("n"), F.max("kind").alias("kind"))
    useful = keep(
        edges.groupBy("context")
        .agg(F.count("kind").alias("seeds"), F.mode("kind", True).alias("like"))
        .where("seeds >= 3"),
        "contexts",
    )
    pairs = texts.select(words(F.lower("text")).alias("w")).select(
        F.explode(F.transform("w", lambda a, i: F.xxhash64(a, F.get("w", i + 1)))).alias("context")
    )
    totals = pairs.where(_maybe_in(useful)).groupBy("context").agg(F.count("*").alias("total")).join(useful.select("context", "like"), "context")
    graph = keep(edges.join(totals, "context"), "pattern-graph")
    known = F.col("kind").isNotNull().cast("double")
    values = graph.select("value", known.alias("score")).distinct()
    for _ in range(rounds):
        quality = keep(
            graph.join(values.select("value", "score"), "value").groupBy("context", "like")
            .agg((F.sum(F.col("n") * F.col("score")) / (F.first("total") + 2)).alias("quality")),
            "pattern-scores",
        )
        values = keep(
            graph.join(quality.drop("like"), "context").groupBy("value").agg(
                F.max(known).alias("known"),
                (1 - F.exp(F.sum(F.log(1 - F.least("quality", F.lit(0.999)))))).alias("found"),
                F.max_by("like", "quality").alias("like"),
            ).select("value", F.greatest("known", "found").alias("score"), "like", "known"),
            "identifier-scores",
        )
    return (
        values.where("known = 0").select("value", "score", F.col("like").alias("kind")),
        quality.select("context", F.col("quality").alias("score"), F.col("like").alias("kind")),
    )


def _followers(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``_row``, ``part`` (number of the piece), ``at`` and ``kind`` of the words that follow ``patterns``.

    ``at`` is the number of white space characters before the word in its piece.
    """
    found = F.transform(F.split(F.lower("piece.text"), SPACE_CLASS), lambda w, i: F.struct(w.alias("w"), i.alias("at")))
    places = texts.select("_row", F.posexplode(_pieces(F.col("text"))).alias("part", "piece")).select(
        "_row", "part", F.filter(found, lambda p: p["w"] != "").alias("p")
    ).select(
        "_row", "part", F.explode(F.transform("p", lambda a, i: F.struct(
            F.xxhash64(a["w"], F.get("p", i + 1)["w"]).alias("context"), F.get("p", i + 2)["at"].alias("at")
        ))).alias("x"),
    ).select("_row", "part", "x.context", "x.at").where("at is not null")
    return places.where(_maybe_in(patterns)).join(patterns, "context").select("_row", "part", "at", "kind")


def _span_at(text: Column, place: Column) -> Column:
    """The word at ``place``, or the number groups that begin there, as a span."""
    before = F.slice(F.split(text, SPACE_CLASS), 1, place["at"])
    return let(F.length(F.array_join(before, " ")) + F.least(place["at"], F.lit(1)), lambda start: let(
        F.regexp_extract(F.substring(text, start + 1, F.length(text)), rf"^(?:{_GROUPS}|[^\x20\x09-\x0D]++)", 0),
        lambda value: F.struct(
            start.alias("start"), F.lit(len(KINDS)).alias("rank"), (start + F.length(value)).alias("end"),
            place["kind"].alias("kind"), value.alias("value"),
        ),
    ))


def _apart(found: Column, known: Column) -> Column:
    return F.filter(found, lambda c: ~F.exists(known, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))


def _search(piece: Column) -> Column:
    """``base``, the spans of the fixed kinds in a piece, and ``open``, numbers that may be identifiers.

    Both are arrays of ``span``, with places in the piece, and ``context``.
    """
    text, none = piece["text"], F.array().cast(_SPAN)
    groups = F.filter(
        _matches(text, _GROUPS, "", len(KINDS)), lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= 5
    )
    numbers = F.when(text.rlike("[0-9]"), F.concat(_matches(text, _CANDIDATE, "", len(KINDS)), groups)).otherwise(none)
    own = lambda spans: F.filter(spans, lambda s: s["start"] >= piece["lead"])
    placed = lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), _context(text, s["start"]).alias("context")))
    return let(own(base_spans(text)), lambda base: F.struct(
        placed(base).alias("base"), placed(_apart(own(numbers), base)).alias("open")
    ))


def _searched_pieces(docs: DataFrame, least_score: float, rounds: int) -> DataFrame:
    """``docs`` (one struct, without the text), ``text`` and ``pieces``, those of the text with ``base`` and ``spans``."""
    packed = F.struct(*(F.lit(None).alias(c) if c == "text" else F.col(c) for c in docs.columns))  # the text is kept once
    found = keep(
        docs.select(
            packed.alias("docs"), "text", F.transform(_pieces(F.coalesce("text", F.lit(""))), _search).alias("hits"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "personal-data",
    )
    hits = found.select("_row", F.posexplode("hits").alias("part", "hits"))
    each = lambda spans: hits.select("_row", "part", F.explode(f"hits.{spans}").alias("x")).select(
        "_row", "part", "x.span", "x.context", F.lower("x.span.value").alias("value")
    )
    opens = each("open")
    seen = each("base").select("context", "value", "span.kind").unionByName(
        opens.select("context", "value", F.lit(None).cast("string").alias("kind"))
    ).where("context is not null")
    likely, patterns = (x.where(F.col("score") >= least_score) for x in _scores(seen, found, rounds))
    more = opens.join(likely.select("value", "kind"), "value").select("_row", "part", "span", "kind").unionByName(
        _followers(found, patterns.select("context", "kind")), allowMissingColumns=True
    )
    by_piece = more.groupBy("_row", "part").agg(F.collect_list(F.struct("span", "at", "kind")).alias("more"))
    by_row = keep(
        by_piece.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("part", "more"))).alias("more")), "contextual-spans"
    )

    def complete(piece: Column, i: Column) -> Column:
        base = F.transform(F.get("hits", i)["base"], lambda h: h["span"])
        extra = F.coalesce(F.try_element_at("more", i), F.array().cast(by_piece.schema["more"].dataType))
        numbers = F.transform(F.filter(extra, lambda m: m["span"].isNotNull()), lambda m: m["span"].withField("kind", m["kind"]))
        followers = F.transform(F.filter(extra, lambda m: m["at"].isNotNull()), lambda m: _span_at(piece["text"], m))
        spans = let(F.concat(base, numbers), lambda known: F.sort_array(F.concat(known, _apart(followers, known))))
        return F.struct(piece["at"], piece["lead"], piece["text"], base.alias("base"), spans.alias("spans"))

    pieces = F.transform(_pieces(F.coalesce("text", F.lit(""))), complete)
    return found.join(by_row, "_row", "left").select("docs", "text", pieces.alias("pieces"))


def find_personal_data(docs: DataFrame, least_score: float = 0.8, rounds: int = 3) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of (start, rank, end, kind, value).

    ``base`` has the fixed kinds, ``spans`` those and the identifiers found by context, which
    take the kind that their context mostly introduces. Neighbouring number groups are one value. Both are ordered by start and kind.
    All rows and columns stay; columns named ``base`` or ``spans`` are replaced. Null and
    empty texts have no spans.
    """
    rest = [c for c in docs.columns if c not in ("base", "spans")]
    found = _searched_pieces(docs.select(*rest), least_score, rounds)
    whole = lambda spans: F.flatten(F.transform("pieces", lambda p: F.transform(
        p[spans], lambda s: s.withField("start", s["start"] + p["at"]).withField("end", s["end"] + p["at"])
    ))).alias(spans)
    return found.select(*(F.col("text") if c == "text" else F.col("docs")[c].alias(c) for c in rest), whole("base"), whole("spans"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_personal_data(docs: DataFrame, least_score: float = 0.8, rounds: int = 3) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together, under the first one's kind. Columns stay as they
    are; ``n_chars``, where there is one, follows the new text. Null texts stay null.
    """
    found = _searched_pieces(docs, least_score, rounds)

    def clean(piece: Column) -> Column:
        start = F.struct(piece["lead"].alias("at"), F.array().cast("array<string>").alias("parts"))

        def cut(state: Column, span: Column) -> Column:
            gap = F.substring(piece["text"], state["at"] + 1, span["start"] - state["at"])
            part = F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))
            return F.when(
                span["start"] >= state["at"],
                F.struct(span["end"].alias("at"), F.array_append(state["parts"], part).alias("parts")),
            ).otherwise(F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["parts"].alias("parts")))

        rest = lambda s: F.substring(piece["text"], s["at"] + 1, F.length(piece["text"]))
        return F.aggregate(piece["spans"], start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), rest(s)))

    text = F.when(F.col("text").isNotNull(), F.array_join(F.transform("pieces", clean), ""))
    out = found.select(F.col("docs").alias("row"), text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document of the dataset."""
    docs = read_dataset_table(spark, sf_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *(count(k) for k in KINDS), F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.col("spans")).alias("spans"),
    )
