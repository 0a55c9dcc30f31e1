"""Detect licences by the digest of their normalised text.

Only full-text matches count, so a licence with one modified clause does not match the original.
Licences are often embedded in longer documents, so each line, paragraph and passage (consecutive
whole paragraphs) is also looked up separately. Candidates are pruned by prefix, suffix and length
before hashing, since a match must start and end like a known licence and cannot be too long for
one. All steps are native Spark expressions.
"""

import json
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.columns import document_key, let, running_sums, text_or_empty
from codeweft.llm.licence_catalogue import (
    load_known_licences,
    load_long_licence_digests,
)
from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize_with_count

SCOPES = ("document", "passage", "paragraph", "line")
_MAX_BROADCAST_DIGESTS = 200_000
_AFFIX_BUCKETS = 1 << 18

# Spellings that licences use interchangeably, as stems without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}
# Spelling normalisation never changes a prefix of this length.
_PREFIX_LENGTH = min(len(commonprefix(pair)) for pair in EQUIVALENT_SPELLINGS.items())
# The suffix after spelling normalisation depends only on a short tail of the original text.
_SUFFIX_LENGTH = 6
_TAIL_LENGTH = 48

# Phrases that surround the copyright holder's name, without spaces or punctuation.
HOLDER_DELIMITERS = (
    ("neitherthenameof", "northenamesof"),
    ("isprovidedby", "asisand"),
    ("asisand", "disclaimsall"),
    ("innoeventshall", "beliable"),
)
MAX_HOLDER_LENGTH = 120
# Words that can start the licence text after a copyright notice on the same line.
OPENING_WORDS = (
    "available",
    "distributed",
    "everyone",
    "licenced",
    "licensed",
    "permission",
    "redistribution",
    "released",
    "spdx",
    "this",
)

# A copyright line starts with a copyright marker followed by another marker, a year or a year
# placeholder. This excludes clauses that just wrap before "copyright" or are numbered "(c)".
_COPYRIGHT_MARKER = r"(?:copyright|copr\.|\(c\)|©)"
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_NOTICE_BODY = rf"(?:[^\n.]++|\.(?![ \t]++(?:{'|'.join(OPENING_WORDS)})\b))*+"
_COPYRIGHT_LINE = (
    rf"(?dm)^{_LINE_PREFIX}(?:©|{_COPYRIGHT_MARKER}[ \t:]*+(?:{_COPYRIGHT_MARKER}|[0-9]{{4}}|[<\[{{]y)){_NOTICE_BODY}"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}$)?"
)


@dataclass(frozen=True)
class _LicenceIndex:
    """A ``digest`` to ``licence`` lookup table, with filters to prune candidates before hashing."""

    digests: DataFrame
    # Length of the longest known licence text in each prefix bucket.
    longest: dict[int, int]
    closings: list[int]

    def most_letters(self, text: Column) -> Column:
        """Return the maximum match length for the text's prefix, or null for an unknown prefix."""
        bucket = _affix_bucket(F.substring(text, 1, _PREFIX_LENGTH))
        max_lengths = F.from_json(F.lit(json.dumps(self.longest)), "map<string, long>")
        # No spelling variant is more than twice as long as its standard form.
        upper_bound = (
            2 * max_lengths[bucket.cast("string")]
            + len(HOLDER_DELIMITERS) * MAX_HOLDER_LENGTH
        )
        return F.when(bucket.isin(list(self.longest)), upper_bound)

    def closes_like(self, text: Column) -> Column:
        return _affix_bucket(_normalised_suffix(text)).isin(self.closings)


def normalise_lines(text: Column) -> Column:
    """Normalise text to lower-case letters, digits and newlines, with copyright lines blanked."""
    unix_text = F.replace(
        F.replace(F.lower(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    without_copyright = F.regexp_replace(unix_text, _COPYRIGHT_LINE, "")
    without_ampersands = F.replace(without_copyright, F.lit("&"), F.lit("and"))
    return F.regexp_replace(without_ampersands, r"[^a-z\p{L}\p{N}\n]+", "")


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _split_paragraphs(lines: Column) -> Column:
    return F.transform(F.split(F.btrim(lines, F.lit("\n")), "\n\n+"), _remove_newlines)


def _affix_bucket(affix: Column) -> Column:
    """Hash a prefix or suffix into one of a fixed number of buckets."""
    return F.pmod(F.hash(affix), F.lit(_AFFIX_BUCKETS))


def _normalise_spelling(text: Column) -> Column:
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))
    return text


def _normalised_suffix(text: Column) -> Column:
    tail = _normalise_spelling(F.substring(text, -_TAIL_LENGTH, _TAIL_LENGTH))
    return F.substring(tail, -_SUFFIX_LENGTH, _SUFFIX_LENGTH)


def _digest(text: Column) -> Column:
    text = _normalise_spelling(text)
    for before, after in HOLDER_DELIMITERS:
        holder_pattern = f"{before}.{{1,{MAX_HOLDER_LENGTH}}}?{after}"
        text = F.regexp_replace(text, holder_pattern, before + after)
    return F.sha2(text, 256)


def compute_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Convert ``licence`` and ``text`` rows to the schema of ``load_long_licence_digests``."""
    normalised = F.col("letters")
    entries = catalogue.select(
        "licence", _remove_newlines(normalise_lines(F.col("text"))).alias("letters")
    )
    return entries.where((normalised != "") & F.isnotnull("licence")).select(
        "licence",
        F.length(normalised).alias("length"),
        F.substring(normalised, 1, _PREFIX_LENGTH).alias("opening"),
        _normalised_suffix(normalised).alias("closing"),
        _digest(normalised).alias("digest"),
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return the ``doc_id``, sorted ``licences`` and supporting ``findings`` for each document.

    A finding holds a ``licence`` and the widest ``scope`` in which it matched: ``document``,
    ``passage``, ``paragraph`` or ``line``. A passage is any number of consecutive paragraphs.
    ``catalogue`` has ``licence`` and ``text`` columns, and defaults to the licences from
    ``load_known_licences`` and ``load_long_licence_digests``. Null and empty texts match nothing,
    and an empty input returns no rows. Rows with the same id and text are deduplicated into one
    document, with the row count in ``copies``.
    """
    spark = docs.sparkSession
    if catalogue is None:
        index = _build_licence_index(
            compute_catalogue_digests(load_known_licences(spark)).unionByName(
                load_long_licence_digests(spark)
            )
        )
    else:
        index = _build_licence_index(compute_catalogue_digests(catalogue))
    unit = F.col("unit")
    is_document_scope = F.col("scope") == 0
    is_match = F.isnotnull("licence")
    is_candidate = index.most_letters(unit) >= F.length(unit)
    units = (
        _extract_text_units(docs, index)
        .where(is_document_scope | is_candidate)
        .select(
            "document", "scope", F.when(is_candidate, _digest(unit)).alias("digest")
        )
    )
    findings = F.sort_array(
        F.collect_set(F.when(is_match, F.struct("licence", "scope")))
    )
    per_document = (
        skewed_join(units, index.digests, ["digest"], "left")
        .where(is_document_scope | is_match)
        .groupBy("document")
        .agg(findings.alias("all"), F.count_if(is_document_scope).alias("copies"))
    )

    def is_widest_scope(finding: Column, pos: Column) -> Column:
        return ~finding["licence"].eqNullSafe(F.get("all", pos - 1)["licence"])

    def with_scope_name(finding: Column) -> Column:
        return finding.withField("scope", F.get(F.lit(list(SCOPES)), finding["scope"]))

    return per_document.select(
        "document.doc_id",
        F.array_distinct("all.licence").alias("licences"),
        F.transform(F.filter("all", is_widest_scope), with_scope_name).alias(
            "findings"
        ),
        "copies",
    )


def _build_licence_index(entries: DataFrame) -> _LicenceIndex:
    digests, count = materialize_with_count(
        entries.groupBy("digest", "opening", "closing").agg(
            F.min("licence").alias("licence"), F.max("length").alias("length")
        )
    )
    max_lengths = (
        digests.groupBy(_affix_bucket(F.col("opening"))).max("length").collect()
    )
    suffix_buckets = (
        digests.select(_affix_bucket(F.col("closing"))).distinct().collect()
    )
    lookup = F.broadcast(digests) if count <= _MAX_BROADCAST_DIGESTS else digests
    return _LicenceIndex(
        lookup, dict(max_lengths), [bucket for (bucket,) in suffix_buckets]
    )


def _candidate_passages(paragraphs: Column, index: _LicenceIndex) -> Column:
    """Concatenate runs of two or more paragraphs that pass the prefix, suffix and length checks."""

    def concat_paragraphs(first: Column, last: Column) -> Column:
        return F.array_join(F.slice(paragraphs, first + 1, last - first + 1), "")

    def build_start(paragraph: Column, pos: Column) -> Column:
        lookahead = concat_paragraphs(pos, pos + _PREFIX_LENGTH)
        head = F.when(
            F.substring(paragraph, _PREFIX_LENGTH, 1) != "", paragraph
        ).otherwise(lookahead)
        return F.struct(pos.alias("place"), index.most_letters(head).alias("room"))

    def build_end(end_offset: Column, pos: Column) -> Column:
        paragraph = paragraphs[pos]
        lookbehind = concat_paragraphs(F.greatest(pos - _TAIL_LENGTH, F.lit(0)), pos)
        suffix_matches = index.closes_like(
            F.when(F.length(paragraph) >= _TAIL_LENGTH, paragraph).otherwise(lookbehind)
        )
        return F.struct(
            pos.alias("place"),
            end_offset.alias("reach"),
            suffix_matches.alias("closes"),
        )

    def build_passages(start: Column, ends: Column) -> Column:
        def is_valid_end(end: Column) -> Column:
            length = end["reach"] - F.zeroifnull(
                F.get(ends, start["place"] - 1)["reach"]
            )
            return (length <= start["room"]) & (end["closes"] | (length < _TAIL_LENGTH))

        # Paragraphs are non-empty, so the maximum length also bounds the paragraph count.
        candidate_ends = F.slice(
            ends, start["place"] + 2, F.least(start["room"], F.size(ends)).cast("int")
        )
        return F.transform(
            F.filter(candidate_ends, is_valid_end),
            lambda end: concat_paragraphs(start["place"], end["place"]),
        )

    def build_all_passages(starts: Column) -> Column:
        end_offsets = let(
            F.transform(paragraphs, lambda paragraph: F.length(paragraph)), running_sums
        )
        passages = let(
            F.transform(end_offsets, build_end),
            lambda ends: F.flatten(
                F.transform(starts, lambda start: build_passages(start, ends))
            ),
        )
        return F.when(F.size(starts) > 0, passages)

    starts = F.filter(
        F.transform(paragraphs, build_start), lambda start: start["room"].isNotNull()
    )
    return let(starts, build_all_passages)


def _extract_text_units(docs: DataFrame, index: _LicenceIndex) -> DataFrame:
    """Explode documents into normalised ``unit`` rows, with ``scope`` indexing into ``SCOPES``."""
    lines = F.col("lines")
    normalised = docs.select(
        document_key().alias("document"),
        normalise_lines(text_or_empty()).alias("lines"),
    )

    paragraphs = F.when(lines.contains("\n\n"), _split_paragraphs(lines))
    passages = let(paragraphs, lambda col: _candidate_passages(col, index))
    single_lines = F.when(
        lines.contains("\n"), F.array_remove(F.split(lines, "\n"), "")
    )
    by_scope = F.posexplode(
        F.array(F.array(_remove_newlines(lines)), passages, paragraphs, single_lines)
    )
    return normalised.select("document", by_scope.alias("scope", "units")).select(
        "document", "scope", F.explode("units").alias("unit")
    )
