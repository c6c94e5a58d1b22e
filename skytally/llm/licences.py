"""Detect the licence of every file in a directory tree using only Spark expressions.

Licence files, headers and notices are matched to templates by the cosine similarity of their sparse TF-IDF vectors,
computed as a join on terms. A file with no licence of its own inherits from the nearest enclosing directory that has a
licence file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.blocks import column
from skytally.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from skytally.operators.frames import salted_join
from skytally.sources.files import checkpoint

UNRECOGNISED = "NOASSERTION"

_OUTPUT_COLUMNS = ("licence", "similarity", "evidence", "licence_path")
_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)
_CUE_PATTERN = r"(?i:licen[cs]|rights\W+reserved|public\W+domain|released\W+under|hereby\W+granted|redistribution\W+and\W+use)"
_LEADING_COMMENTS_PATTERN = (
    r"(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|(?:#|//|--|;)[^\n]*+))++"
)
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s"
# Any line without a word separates paragraphs: blank lines, horizontal rules and empty comment lines.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_WRAPPED_SENTENCE_BREAK_PATTERN = (
    _PARAGRAPH_BREAK_PATTERN + r"|(?<=[.!?])[^\p{L}\p{N}\s]{0,4}\s"
)
# Code before a notice has no closing full stop, so also start each sentence at its first and last lines with a cue.
_FROM_CUE_LINE_PATTERNS = [
    rf"(?dm)\A(?s:{prefix})^(.*?{_CUE_PATTERN}(?s:.*))" for prefix in (".*?", ".*")
]
# A heading is a line where no word starts in lower case. Capture the next line too, as it may contain the version.
_HEADING_PATTERN = r"(?dm)^(?!.*\b\p{Ll})(?=(.++\n?.*+))"
# Minimum fraction of the similarity that must come from words, not numbers. Stops "1. Definitions" matching CC0 1.0.
_WORD_SHARE = 1 / 3


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect each file's licence, replacing `text` with `licence`, `similarity`, `evidence` and `licence_path`.

    `files` needs `path` and `text` columns, and `templates` holds (licence, text) pairs. `evidence` is `file` for a
    licence file (LICENSE, COPYING, etc.), `header` if a passage anywhere in the file matches a template, `inherited`,
    or `none`, in which case the other three columns are null. `licence_path` is the file the licence was read from.

    Wherever a file mentions licensing, the surrounding line, sentence, paragraph and leading comment are compared with
    the templates, along with the sentence windows that start there, regardless of line wrapping. For a licence file,
    the full text, each paragraph, each heading and the sentence windows are compared.

    The most similar licence is selected, with ties broken by name. There are two exceptions: any grant outranks a bare
    "all rights reserved", and a template is superseded by a longer one that contains it and is the best match for
    another passage (e.g. 2-clause BSD by 3-clause BSD). An unmatched licence file is `NOASSERTION` and blocks
    inheritance from parent directories. Null text is treated as empty, files without a path inherit nothing, and
    duplicate rows are preserved. Other columns pass through unless their names collide with the output columns.
    """
    passthrough_columns = [
        name for name in files.columns if name.lower() not in (*_OUTPUT_COLUMNS, "text")
    ]
    is_licence_file = F.coalesce(
        F.col("path").rlike(_LICENCE_FILE_PATTERN), F.lit(False)
    )
    # A notice may insert extra sentences, such as an address, between those of its template.
    max_sentences = 2 * max(
        len(re.split(_SENTENCE_BREAK_PATTERN, text)) for _, text in templates
    )
    scanned_df = checkpoint(
        files.select(
            F.struct(*map(column, passthrough_columns)).alias("others"),
            "path",
            _directory(F.col("path")).alias("directory"),
            is_licence_file.alias("is_licence_file"),
            _extract_candidate_passages(
                F.coalesce("text", F.lit("")), is_licence_file, max_sentences
            ).alias("passages"),
        ).withColumns(
            {
                "wording": F.md5(F.to_json("passages")),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    wordings_df = scanned_df.select("wording", "passages").dropDuplicates(["wording"])
    matches_df = _find_best_matches(wordings_df, templates, min_similarity)
    detected_df = checkpoint(
        salted_join(
            scanned_df.drop("passages"), matches_df, "wording", "row", "left"
        ).withColumn(
            "licence",
            F.coalesce("licence", F.when(F.col("is_licence_file"), UNRECOGNISED)),
        )
    )

    evidence = F.when(F.col("is_licence_file"), "file").otherwise("header")
    finding = F.when(
        F.col("licence").isNotNull(), _licence_match_struct(evidence)
    ).otherwise(F.col("inherited"))
    resolved_df = salted_join(
        detected_df,
        _resolve_inherited_licences(detected_df),
        "directory",
        "row",
        "left",
    ).select("others", finding.alias("finding"))
    return resolved_df.select("others.*", "finding.*").fillna({"evidence": "none"})


def _directory(path: Column) -> Column:
    """Return the directory components of a path, excluding empty components and `.`."""
    parts = F.split(path, "/")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _extract_candidate_passages(
    text: Column, is_licence_file: Column, max_sentences: int
) -> Column:
    """Extract the passages of a text that may state a licence."""
    paragraphs = F.split(text, _PARAGRAPH_BREAK_PATTERN)
    windows = _extract_sentence_windows(text, max_sentences)
    parts = F.concat(
        F.array(F.regexp_extract(text, _LEADING_COMMENTS_PATTERN, 0)),
        F.split(text, _SENTENCE_BREAK_PATTERN),
        paragraphs,
    )
    notice_passages = F.array_union(
        F.filter(parts, lambda part: part.rlike(_CUE_PATTERN)), windows
    )
    licence_file_passages = F.array_union(
        F.concat(
            F.array(text),
            paragraphs,
            F.regexp_extract_all(text, F.lit(_HEADING_PATTERN)),
        ),
        windows,
    )
    return (
        F.when(is_licence_file, licence_file_passages)
        .when(text.rlike(_CUE_PATTERN), notice_passages)
        .otherwise(F.array())
    )


def _extract_sentence_windows(text: Column, max_sentences: int) -> Column:
    """Extract windows of up to `max_sentences` sentences whose first sentence contains a licence cue.

    Windows cross line and paragraph breaks because licence grants do.
    """

    def build_windows(sentences: Column) -> Column:
        def build_windows_at(sentence: Column, index: Column) -> Column:
            def extend_prefix(prefix: Column) -> Column:
                lengths = F.lit(list(range(max_sentences)))
                return F.transform(
                    lengths,
                    lambda length: F.concat_ws(
                        " ", prefix, F.slice(sentences, index + 2, length)
                    ),
                )

            prefixes = F.array(
                sentence,
                *(
                    F.regexp_extract(sentence, pattern, 1)
                    for pattern in _FROM_CUE_LINE_PATTERNS
                ),
            )
            windows = F.flatten(F.transform(F.array_distinct(prefixes), extend_prefix))
            return F.when(sentence.rlike(_CUE_PATTERN), windows).otherwise(F.array())

        return F.flatten(F.transform(sentences, build_windows_at))

    sentences_with_letters = F.filter(
        F.split(text, _WRAPPED_SENTENCE_BREAK_PATTERN),
        lambda sentence: sentence.rlike(r"\p{L}"),
    )
    # Bind the sentences to a lambda argument so the text is split once rather than once per window.
    return F.transform(F.array(sentences_with_letters), build_windows)[0]


def _term_frequencies(df: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the log-scaled frequency `tf` of each `term` in each `text`. Terms are words and version numbers."""
    normalised_text = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")),
        r"v(?=\d)|\.0\b",
        " ",
    )
    terms = F.regexp_extract_all(normalised_text, F.lit(r"\p{L}+0?|\d+(?:\.\d+)?"), 0)
    counts_df = (
        df.select(*key_columns, F.explode(terms).alias("term"))
        .groupBy(*key_columns, "term")
        .count()
    )
    return counts_df.select(*key_columns, "term", (1 + F.log("count")).alias("tf"))


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each `term`, its `idf` and its L2-normalised weight in each template containing it.

    Document frequency is the number of licences that use the term, so a file's result is independent of other files.
    """
    licences, texts = zip(*templates)
    exploded_templates = F.posexplode(
        F.arrays_zip(
            F.lit(list(licences)).alias("licence"), F.lit(list(texts)).alias("text")
        )
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(exploded_templates.alias("template", "listed"))
        .select("template", "listed.*")
    )
    document_frequency = F.size(
        F.collect_set("licence").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    return (
        _term_frequencies(templates_df, "template", "licence")
        .withColumn("idf", 1 + F.log(len(set(licences)) / document_frequency))
        .withColumn(
            "weight",
            weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "licence", "weight")).alias("postings")
        )
    )


def _find_best_matches(
    wordings_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `licence` and its `similarity` for each distinct `wording` with a passage matching a template."""
    passages_df = wordings_df.select(
        "wording", F.posexplode("passages").alias("passage", "text")
    )
    # Out-of-vocabulary terms, such as names and years, get the minimum IDF, like terms common to every licence.
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    product = F.col("share") * F.col("weight")
    is_word = F.col("term").rlike(r"^\D")
    sort_key = F.struct(
        F.col("licence") == RIGHTS_RESERVED,
        -F.col("similarity"),
        "licence",
        "similarity",
        "template",
    )
    template_texts = F.lit([text for _, text in templates])

    def is_not_superseded(match: Column) -> Column:
        template_text = template_texts[match["template"]]
        matched_texts = F.transform(
            "matches", lambda other: template_texts[other["template"]]
        )
        return ~F.exists(
            matched_texts,
            lambda text: text.contains(template_text) & (text != template_text),
        )

    return (
        _term_frequencies(passages_df, "wording", "passage")
        .join(
            F.broadcast(_build_postings(wordings_df.sparkSession, templates)),
            "term",
            "left",
        )
        .withColumn(
            "share",
            weight
            / F.sqrt(F.sum(weight**2).over(Window.partitionBy("wording", "passage"))),
        )
        .select("wording", "passage", "term", "share", F.inline("postings"))
        .groupBy("wording", "passage", "template", "licence")
        .agg(
            F.round(F.sum(product), 9).alias("similarity"),
            F.sum(F.when(is_word, product)).alias("by_words"),
        )
        .filter(
            (F.col("similarity") >= min_similarity)
            & (F.col("by_words") >= _WORD_SHARE * F.col("similarity"))
        )
        .groupBy("wording", "passage")
        .agg(F.min(sort_key).alias("match"))
        .groupBy("wording", "match.template")
        .agg(F.min("match").alias("match"))
        .groupBy("wording")
        .agg(F.collect_list("match").alias("matches"))
        .select(
            "wording", F.array_min(F.filter("matches", is_not_superseded)).alias("best")
        )
        .select("wording", "best.licence", "best.similarity")
    )


def _resolve_inherited_licences(detected_df: DataFrame) -> DataFrame:
    """Resolve the `inherited` licence of each distinct `directory` from the nearest licence file in or above it."""
    sort_key = F.struct(F.isnull("similarity"), -F.col("similarity"), "licence", "path")
    declared_df = (
        detected_df.filter("is_licence_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(_licence_match_struct(F.lit("inherited")), sort_key).alias(
                "inherited"
            )
        )
    )
    ancestors_df = (
        detected_df.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, "depth"))
    )
    candidates_df = salted_join(ancestors_df, declared_df, "ancestor", "directory")
    return candidates_df.groupBy("directory").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )


def _licence_match_struct(evidence: Column) -> Column:
    return F.struct(
        "licence",
        "similarity",
        evidence.alias("evidence"),
        F.col("path").alias("licence_path"),
    )
