"""Licence detection for every file in a directory tree.

Each file is first matched against licence templates by cosine similarity of sparse TF-IDF vectors.
Every line, every paragraph and the full text are scored as separate passages, so a header is
detected regardless of its position or the file's length. Files that declare no licence then inherit
from the nearest ancestor folder with a licence file.
"""

import string
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starmart.llm.arrays import (
    is_run_start,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from starmart.llm.expressions import let
from starmart.llm.license_templates import Template, common_templates
from starmart.llm.sharing import share
from starmart.llm.words import as_bytes, split_words, batched_text_udf
from starmart.operators.joins import skew_join
from starmart.workspace import spill

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)*)?(\.(txt|md|rst|html|lesser|lib))?$"

_MATCHES_TYPE = "array<struct<evidence: double, similarity: double, license: string>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"evidence": pa.float64(), "similarity": pa.float64(), "license": pa.string()}
    )
)
# Lowercase the text and replace punctuation with spaces, which also strips comment markers.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    string.ascii_lowercase.encode() + b" " * len(string.punctuation),
)
_PRODUCTS_PER_BATCH = 1 << 20


def scan_licenses(
    files: DataFrame,
    templates: Iterable[Template] | None = None,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect each file's licence, given its ``doc_id``, ``path`` (``/``-separated) and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` (``license file``,
    ``header`` or ``inherited``), ``license_path`` (the file declaring the licence) and ``named``
    (all licences matched in the file itself). If several match, the one with the most matching text
    is selected, with ties going to the name that sorts last. Files with no licence get nulls.

    A licence file that matches no template propagates ``NOASSERTION`` to the files below it,
    overriding licences higher in the tree. Null and empty texts match nothing, and files with a
    null path inherit nothing. Each input row yields one output row, including duplicates and null
    ids; other columns are ignored. Only the templates are broadcast, and no text is shuffled.
    """
    index = TemplateIndex(
        common_templates() if templates is None else templates, min_similarity
    )
    broadcast = share(files.sparkSession, index)

    def match_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast.value.match(texts), _MATCHES_ARROW_TYPE)

    matches = batched_text_udf(match_licenses, _MATCHES_TYPE)(
        col("text").cast("string")
    )
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    scanned = spill(
        files.select(
            "doc_id",
            "path",
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("folder"),
            get(segments, size(segments) - 1)
            .rlike(LICENSE_FILE_PATTERN)
            .alias("is_license_file"),
            matches.alias("matches"),
        )
    )
    best = array_max("matches")
    is_license_file = col("is_license_file")
    declared = struct(
        best["evidence"].alias("evidence"),
        coalesce(best["license"], lit(UNRECOGNISED)).alias("license"),
        best["similarity"].alias("similarity"),
        col("path").alias("license_path"),
    )
    scanned = scanned.withColumn(
        "stated", when(best.isNotNull() | is_license_file, declared)
    )
    licensed = (
        scanned.filter(is_license_file)
        .groupBy("folder")
        .agg(F.max("stated").alias("above"))
    )
    inherited = _find_nearest_licensed_ancestors(
        scanned.select("folder").distinct(), licensed
    )

    effective_license = coalesce("stated", "above")
    origin = (
        when(is_license_file, "license file")
        .when(col("stated").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
    )
    return skew_join(scanned, inherited, ["folder"], "left").select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_license["license_path"].alias("license_path"),
        sort_array("matches.license").alias("named"),
    )


def _find_nearest_licensed_ancestors(
    folders: DataFrame, licensed: DataFrame
) -> DataFrame:
    """Map each ``folder`` to the licence (``above``) of the deepest licensed folder on its path."""

    def get_ancestors(segments: Column) -> Column:
        depths = sequence(lit(0), size(segments))
        return transform(depths, lambda depth: F.slice(segments, 1, depth))

    ancestors = folders.dropna().select(
        "folder",
        posexplode(let(col("folder"), get_ancestors)).alias("depth", "ancestor"),
    )
    matched = skew_join(
        ancestors, licensed.withColumnRenamed("folder", "ancestor"), ["ancestor"]
    )
    return matched.groupBy("folder").agg(max_by("above", "depth").alias("above"))


class TemplateIndex:
    """Inverted index of L2-normalised TF-IDF template vectors, with one posting list per term.

    Term frequencies are log-scaled. Document frequencies come from the templates alone, so a file's
    result does not depend on other files. Out-of-vocabulary terms get the maximum IDF and
    contribute to the norm of a passage's vector.
    """

    def __init__(self, templates: Iterable[Template], min_similarity: float):
        templates = list(templates)
        term_freqs = [
            Counter(template.text.encode().translate(_NORMALIZATION_TABLE).split())
            for template in templates
        ]
        if not (term_freqs and all(term_freqs) and 0 < min_similarity <= 1):
            raise ValueError(
                "give templates that have words, and a similarity above 0 and up to 1"
            )
        self._licenses = [template.license for template in templates]
        self._min_similarity = min_similarity - 1e-9
        postings = sorted(
            (term, i, n) for i, tf in enumerate(term_freqs) for term, n in tf.items()
        )
        terms, template_ids, counts = zip(*postings)
        doc_freqs = Counter(terms)
        self._vocabulary = pa.array(list(doc_freqs), pa.large_binary())
        self._sizes = np.array(list(doc_freqs.values()))
        self._starts = sizes_to_offsets(self._sizes)
        self._owners = np.array(template_ids)
        # Append an extra IDF weight for out-of-vocabulary terms.
        self._idf = 1 + np.log((1 + len(term_freqs)) / (1 + np.append(self._sizes, 0)))
        weights = (1 + np.log(counts)) * np.repeat(self._idf[:-1], self._sizes)
        self._lengths = np.sqrt(np.bincount(self._owners, weights**2))
        self._weights = weights / self._lengths[self._owners]

    def match(self, texts: pa.Array) -> list[list[tuple[float, float, str]]]:
        """Return the best (evidence, similarity, name) for each licence matched in each text.

        Evidence is the similarity multiplied by the template vector's norm, so a full paragraph
        of one licence outweighs a one-line mention of another.
        """
        normalized = pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts)],
            pa.large_binary(),
        )
        lines = pc.split_pattern(normalized, "\n")
        words = split_words(lines.flatten().view(pa.large_string()))
        encoded = words.values.dictionary_encode()
        terms = (
            pc.index_in(encoded.dictionary, self._vocabulary).fill_null(-1).to_numpy()
        )
        line_sizes = np.diff(words.bounds)
        line_to_text = np.repeat(
            np.arange(len(texts)), np.diff(lines.offsets.to_numpy())
        )
        is_text_start = is_run_start(line_to_text)

        matches: list[dict] = [{} for _ in range(len(texts))]
        for is_start in (
            np.ones_like(is_text_start),
            is_text_start | (line_sizes == 0),
            is_text_start,
        ):
            passages = np.repeat(np.cumsum(is_start) - 1, line_sizes)
            passage_to_text = line_to_text[is_start]
            vectors = self._unit_vectors(passages, encoded.indices.to_numpy(), terms)
            for passage, template_id, similarity in self._closest_templates(*vectors):
                name, best = (
                    self._licenses[template_id],
                    matches[passage_to_text[passage]],
                )
                evidence = round(similarity * self._lengths[template_id], 9)
                best[name] = max(
                    best.get(name, ()), (evidence, round(similarity, 9), name)
                )
        return [list(best.values()) for best in matches]

    def _unit_vectors(
        self, passages: np.ndarray, codes: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build sparse unit vectors (passage, term, weight), pruning passages that cannot match."""
        pairs = np.sort(passages << 32 | codes)
        offsets = run_offsets(pairs)
        passages = pairs[offsets[:-1]] >> 32
        terms = terms[pairs[offsets[:-1]] & 0xFFFFFFFF]
        weights = (1 + np.log(np.diff(offsets))) * self._idf[terms]
        weights /= np.sqrt(np.bincount(passages, weights**2))[passages]
        # The norm of a vector's in-vocabulary terms is an upper bound on its cosine similarity.
        upper_bounds = np.sqrt(np.bincount(passages, weights**2 * (terms >= 0)))
        mask = (terms >= 0) & (upper_bounds[passages] >= self._min_similarity)
        return passages[mask], terms[mask], weights[mask]

    def _closest_templates(
        self, passages: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> Iterable[tuple[int, int, float]]:
        """Yield (passage, nearest template, cosine similarity) where the threshold is met."""
        offsets = run_offsets(passages)
        num_templates = len(self._licenses)
        product_counts = np.diff(sizes_to_offsets(self._sizes[terms])[offsets])
        for batch in bounded_slices(
            product_counts + num_templates, _PRODUCTS_PER_BATCH
        ):
            entries = slice(offsets[batch.start], offsets[batch.stop])
            num_rows = batch.stop - batch.start
            sizes = self._sizes[terms[entries]]
            postings = concat_ranges(self._starts[terms[entries]], sizes)
            cells = (
                np.repeat(np.arange(num_rows), product_counts[batch]) * num_templates
                + self._owners[postings]
            )
            products = np.repeat(weights[entries], sizes) * self._weights[postings]
            similarities = np.bincount(
                cells, products, num_rows * num_templates
            ).reshape(num_rows, num_templates)
            for row in np.flatnonzero(similarities.max(axis=1) >= self._min_similarity):
                template_id = similarities[row].argmax()
                yield passages[offsets[batch.start + row]], template_id, similarities[
                    row, template_id
                ]
