"""Information-theoretic sanitisation, with built-in functions only.

Masking an identifier is not enough if other words of the text give it away. Following Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016), the *disclosure* of entity e
by term t is the share of e's information content that t carries:

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

The probabilities are shares of all documents: those that mention e, that hold t, and that do both.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyward.functions.arrays import bind_once
from tallyward.llm.columns import (
    gaps,
    find_regex_matches,
    extract_substrings,
    get_unused_column_name,
)
from tallyward.llm.identifiers import (
    DIRECT_IDENTIFIERS,
    SPANS_TYPE,
    Identifier,
    find_identifier_spans,
    merge_overlapping_spans,
    span,
)
from tallyward.llm.membership import KeySet
from tallyward.operators.skew import broadcast_if_small, skew_aware_join
from tallyward.runtime.scratch import stage

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"

_EPSILON = 1e-9


def initial_letters(term: Column) -> Column:
    """The class of all terms that begin alike, as postcodes are coarsened: `90210` becomes `90*`."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """What is protected, and how much a term may say about it.

    A term is risky for an entity if they share `min_support` documents or more, at any distance, and its
    disclosure exceeds `max_disclosure`. `generalise` maps a lower-case term to a broader one, or to null if
    there is none.
    """

    identifiers: Sequence[Identifier] = DIRECT_IDENTIFIERS
    max_disclosure: float = 0.9
    min_support: int = 1
    generalise: Callable[[Column], Column] = initial_letters


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Add `sanitized_text` and the `spans` of the original text that it replaces.

    Each identifier becomes a placeholder such as `[EMAIL]`. A term that is risky for any entity of its document is
    generalised throughout that document, or removed if the broader term is risky too. Spans are
    `(kind, start, end)` in code points: the identifiers by kind, then the terms with the kind `term`.

    Every row is returned, and each counts as a document, repeated or not. Texts without an identifier, null
    and empty ones among them, stay as they are and are not shuffled. Texts of any length are read whole. No
    other column is read; one with the name of a result is replaced. An empty table gives an empty result.
    """
    spans = find_identifier_spans(col(text_column), policy.identifiers)
    exposed = stage(
        docs.filter(size(spans) > 0)
        .select(
            monotonically_increasing_id().alias("key"),
            struct("*").alias("row"),
            spans.alias("spans"),
        )
        .withColumn("mentions", merge_overlapping_spans(col("spans")))
    ).withColumn("text", col("row")[text_column])

    entities = stage(_extract_document_entities(exposed))
    terms = stage(_extract_document_terms(exposed))
    contents = entities.unionByName(terms, allowMissingColumns=True)
    texts = docs.select(col(text_column).alias("text"))
    scores = compute_disclosure_scores(
        contents, texts, policy.generalise, above=policy.max_disclosure
    )
    is_risky = (col("disclosure") > policy.max_disclosure) & (
        col("together") >= policy.min_support
    )
    risky = stage(scores.filter(is_risky).select("entity", "term"))
    edits = _build_term_edits(
        exposed, stage(_build_replacements(entities, terms, risky, policy.generalise))
    )

    result = get_unused_column_name(docs, "result")
    changed = exposed.join(edits, "key", "left").select(
        "row.*", _apply_redactions().alias(result)
    )
    changed = changed.withColumns(
        {name: col(result)[name] for name in ("sanitized_text", "spans")}
    ).drop(result)
    unchanged = {"sanitized_text": col(text_column), "spans": array().cast(SPANS_TYPE)}
    return docs.filter(size(spans) == 0).withColumns(unchanged).union(changed)


def compute_disclosure_scores(
    contents: DataFrame,
    texts: DataFrame,
    generalise: Callable[[Column], Column],
    above: float | None = None,
) -> DataFrame:
    """The `disclosure` of each `entity` by each `term` of its documents, and by the broader form of that term.

    Each row of `contents` says that the document `key` holds an `entity`, a `term` or both; `texts` is the whole
    corpus. Pairs whose term is too common for a disclosure over `above` are never formed. An entity that every
    document mentions has no information to disclose, and gets nulls.
    """
    mentions = stage(
        contents.filter("entity IS NOT NULL").select("key", "entity").distinct()
    )
    mentions = skew_aware_join(
        mentions,
        stage(mentions.groupBy("entity").agg(count("*").alias("with_entity"))),
        ["entity"],
    )

    both_forms = explode(array_compact(array("term", generalise(col("term")))))
    terms = stage(
        contents.filter("term IS NOT NULL")
        .select("key", both_forms.alias("term"))
        .distinct()
    )
    vocabulary = bind_once(
        _extract_distinct_terms(col("text")),
        lambda own: array_union(own, transform(own, lambda term: generalise(term))),
    )
    wanted = KeySet(terms.select("term").distinct()).bitmap.likely(
        texts.select(explode(vocabulary).alias("term"))
    )
    terms = skew_aware_join(
        terms,
        stage(wanted.groupBy("term").agg(count("*").alias("with_term"))),
        ["term"],
    )

    information = log(lit(texts.count()) / col("with_entity"))
    pairs = terms.join(mentions, "key")
    if above is not None:
        # A term discloses most if all of the entity's documents hold it. One that fails even then cannot pass.
        commonest = col("with_entity") * exp((1 - above) * information)
        pairs = pairs.filter(zeroifnull("with_term") <= commonest * (1 + _EPSILON))
    counted = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        count("*").alias("together")
    )

    # A term that is glued to an identifier is part of a longer word in the corpus count.
    certainty = col("together") / greatest("with_term", "together")
    return counted.select(
        "entity",
        "term",
        "together",
        (1 + try_divide(log(certainty), information)).alias("disclosure"),
    )


def _extract_distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _extract_document_entities(exposed: DataFrame) -> DataFrame:
    """The entities of each document.

    Entities with the same documents have the same scores, so one stands for them all. A long list of
    addresses then meets its terms once, and not once per address.
    """
    mentions = col("mentions")
    named = exposed.select(
        "key",
        explode(extract_substrings(col("text"), mentions["start"], mentions["end"])),
    )
    entities = stage(
        named.select("key", xxhash64(lower("col")).alias("entity")).distinct()
    )
    digests = entities.groupBy("entity").agg(
        bit_xor(xxhash64("key")).alias("documents")
    )
    representatives = stage(
        digests.groupBy("documents")
        .agg(F.min("entity").alias("entity"))
        .select("entity")
    )
    return skew_aware_join(entities, representatives, ["entity"], "semi")


def _extract_document_terms(exposed: DataFrame) -> DataFrame:
    """The distinct terms of each document: those that the corpus count sees, and those glued to a mention."""
    outside = regexp_extract_all(
        array_join(gaps(col("text"), col("mentions")), " "), lit(TERM_PATTERN), 0
    )
    terms = array_union(
        _extract_distinct_terms(col("text")),
        transform(outside, lambda term: lower(term)),
    )
    return exposed.select("key", explode(terms).alias("term"))


def _build_replacements(
    entities: DataFrame,
    terms: DataFrame,
    risky: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """What each risky term of each document is replaced with."""
    # By term first: joined by entity, each document of a common entity would meet the risky terms of all the others.
    found = skew_aware_join(terms, risky, ["term"], "inner").join(
        broadcast_if_small(entities), ["key", "entity"], "semi"
    )
    found = stage(found).withColumn("broader", generalise(col("term")))
    broader = risky.select(
        "entity", col("term").alias("broader"), lit(True).alias("still_risky")
    )
    safe_form = when(count("still_risky") == 0, col("broader"))
    judged = skew_aware_join(found, broader, ["entity", "broader"]).groupBy(
        "key", "term", "broader"
    )
    return judged.agg(
        coalesce(safe_form, lit(REDACTION_PLACEHOLDER)).alias("replacement")
    ).drop("broader")


def _build_term_edits(exposed: DataFrame, replacements: DataFrame) -> DataFrame:
    """Per document, every place outside a mention where one of its risky terms stands, in text order."""
    mentions = col("mentions")
    offsets = concat(array(lit(0)), mentions["end"])
    between = zip_with(
        gaps(col("text"), mentions),
        offsets,
        lambda gap, offset: struct(gap.alias("gap"), offset.alias("offset")),
    )
    # A few bits per document rule out most of its terms before they are shuffled.
    bit = expr("shiftleft(1L, hash(term) & 63)")
    sieves = replacements.groupBy("key").agg(bit_or(bit).alias("sieve"))
    occurrences = (
        exposed.join(broadcast_if_small(sieves), "key")
        .select("key", "sieve", inline(between))
        .select(
            "key",
            "sieve",
            "offset",
            inline(find_regex_matches(col("gap"), TERM_PATTERN)),
        )
        .selectExpr(
            "key",
            "sieve",
            "lower(value) AS term",
            "offset + start AS start",
            "offset + end AS end",
        )
        .filter(col("sieve").bitwiseAND(bit) != 0)
    )
    edits = occurrences.join(broadcast_if_small(replacements), ["key", "term"])
    return edits.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end", "replacement"))).alias("edits")
    )


def _apply_redactions() -> Column:
    """The new text and all spans of an exposed document."""

    def placeholder(mention: Column) -> Column:
        label = concat(lit("["), upper(mention["kind"]), lit("]"))
        return struct(
            mention["start"].alias("start"),
            mention["end"].alias("end"),
            label.alias("replacement"),
        )

    def apply(edits: Column) -> Column:
        parts = zip_with(
            gaps(col("text"), edits),
            edits["replacement"],
            lambda gap, new: concat_ws("", gap, new),
        )
        return array_join(parts, "")

    term_edits = coalesce("edits", array())
    text = bind_once(
        sort_array(concat(transform("mentions", placeholder), term_edits)), apply
    )
    term_spans = transform(
        term_edits, lambda edit: span(lit("term"), edit["start"], edit["end"])
    )
    return struct(
        text.alias("sanitized_text"), concat("spans", term_spans).alias("spans")
    )
