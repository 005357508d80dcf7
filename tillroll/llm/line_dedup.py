"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    least,
    levenshtein,
    lit,
    log,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillroll.llm.tables import select_texts_by_id
from tillroll.operators.columns import with_columns_no_pushdown
from tillroll.operators.graph import connected_components
from tillroll.sources.scratch import materialize, release, stored_result

WORD_PATTERN = r"[\p{javaLetterOrDigit}\p{M}]+"

_DIGEST_COLUMNS = ["digest", "second_digest"]
_BYTES_PER_WORD = 4
_PIECE_WORDS = 4
_MIN_HASHES = 3
_SEGMENT_SIZES = (16, 512)
_CODE_POINTS = 0x110000

# Line lengths are bucketed into bands that grow by this factor. Each pass processes a range of bands, so only a subset
# of the join keys is on disk at a time.
_BAND_GROWTH = 1.25
_PASSES = 4


def remove_similar_lines(
    docs: DataFrame, min_percent: int = 80, min_chars: int = 10, crowd_size: int = 32
) -> DataFrame:
    """Deduplicate lines, keeping the first of each connected component of similar lines by `doc_id`, then position.

    Returns one row per document: `doc_id`, the remaining `text`, `n_lines` and `n_removed`. Uses no Python UDFs.

    Lines are normalised to lowercase words without punctuation. Two lines are similar if their words are identical or
    their word-level edit similarity (1 - edit distance / length of the longer line) is at least `min_percent`.

    No similar pair is missed: each line is split into more pieces than its edit budget, so at least one piece appears
    unchanged in every similar line of equal or shorter length. Pieces that occur more than `crowd_size` times are not
    used to pair lines. Lines that depend on such frequent pieces are joined on their rarest words instead, so
    `crowd_size` does not affect the result.

    Lines with fewer than `min_chars` characters after normalisation, including blank lines, are always kept. Null text
    is treated as empty, and a document with all its lines removed has empty text. Rows with a null id are dropped, and
    rows with the same id form one document (see `select_texts_by_id`). Other columns are ignored.
    """
    if not 0 < min_percent <= 100 or min_chars < 1:
        raise ValueError(
            "min_percent must lie from 1 to 100, and min_chars must be positive"
        )
    texts = select_texts_by_id(docs)
    linker = _Linker(min_percent, crowd_size)
    duplicates = (
        _find_duplicate_lines(texts, min_chars, linker)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("surplus"))
    )

    lines = col("lines")
    kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "surplus")
    text = coalesce(
        array_join(transform(kept_indices, lambda line_no: lines[line_no]), "\n"),
        "text",
    )
    counts = {
        "n_lines": F.size(lines).cast("long"),
        "n_removed": zeroifnull(array_size("surplus")).cast("long"),
    }
    joined = _with_lines(texts.join(duplicates.hint("shuffle_hash"), "doc_id", "left"))
    return with_columns_no_pushdown(joined, {"text": text, **counts}).select(
        "doc_id", "text", *counts
    )


def _encode_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the sort key (`place`), digests and encoded words (`spelling`) of each line that meets `min_chars`."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "content")
    )
    tokenized = with_columns_no_pushdown(lines, {"words": _words(col("content"))})
    n_words = F.size("words")
    return tokenized.filter(
        (n_words >= min_chars) | (F.length(concat_ws(" ", "words")) >= min_chars)
    ).select(
        struct("doc_id", "line_no").alias("place"),
        xxhash64("words").alias("digest"),
        xxhash64(n_words, "words").alias("second_digest"),
        n_words.alias("n_words"),
        _encode_words_as_chars(col("words")).alias("spelling"),
    )


@stored_result
def _find_duplicate_lines(
    texts: DataFrame, min_chars: int, linker: "_Linker"
) -> DataFrame:
    """Return the `doc_id` and `line_no` of every line that is not the first in its duplicate group."""
    encoded = materialize(_encode_lines(texts, min_chars))
    by_words = encoded.groupBy(*_DIGEST_COLUMNS, "n_words", "spelling")
    line_counts = by_words.agg(
        F.min("place").alias("place"), count("*").alias("copies")
    )
    distinct = materialize(
        line_counts.withColumn("line", monotonically_increasing_id())
    )
    first_occurrences = distinct.filter(col("copies") > 1).select(
        *_DIGEST_COLUMNS, col("place").alias("first")
    )
    exact_dups = materialize(
        _exclude_first_occurrences(encoded, first_occurrences, _DIGEST_COLUMNS)
    )
    release(encoded)
    lines = linker.with_common_pieces(distinct)
    release(distinct)

    clustered = materialize(
        lines.join(linker.components(lines), "line").select("component", "place")
    )
    first_occurrences = clustered.groupBy("component").agg(
        F.min("place").alias("first")
    )
    return exact_dups.unionByName(
        _exclude_first_occurrences(
            clustered, materialize(first_occurrences), ["component"]
        )
    )


def _exclude_first_occurrences(
    lines: DataFrame, first_occurrences: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        lines.join(first_occurrences, join_keys)
        .filter(col("place") != col("first"))
        .select("place.*")
    )


class _Linker:
    """Finds connected components of similar lines. Input lines are distinct, each with a unique id in `line`."""

    def __init__(self, min_percent: int, crowd_size: int):
        self._min_percent = min_percent
        self._crowd_size = crowd_size

    def with_common_pieces(self, lines: DataFrame) -> DataFrame:
        """Add each line's length `band`, the indices of its frequent pieces (`common`), `crowded` and `needed`.

        A line is `crowded` if its edit budget is enough to change all its infrequent pieces. A similar line contains at
        least `needed` of those pieces, unless the line is crowded and all its unchanged pieces are frequent.
        """
        n_words = col("n_words")
        pieces = lines.filter(self._edits(n_words) > 0).withColumn(
            "piece", explode(self._piece_numbers())
        )
        hashed = pieces.select(
            "line", "piece", xxhash64(self._piece_words()).alias("run")
        )
        hot_keys = materialize(
            hashed.groupBy("run")
            .count()
            .filter(col("count") > self._crowd_size)
            .select("run")
        )
        sorted_indices = sort_array(collect_list("piece")).alias("common")
        common = materialize(
            hashed.join(hot_keys, "run", "semi").groupBy("line").agg(sorted_indices)
        )
        joined = lines.drop(*_DIGEST_COLUMNS).join(
            common.hint("shuffle_hash"), "line", "left"
        )
        min_unchanged = self._n_spared(n_words)
        n_common = zeroifnull(array_size("common"))
        new_columns = {
            "band": _length_band(n_words),
            "common": coalesce("common", array()),
            "crowded": n_common >= min_unchanged,
            "needed": greatest(min_unchanged - n_common, lit(1)),
        }
        return materialize(joined.withColumns(new_columns))

    def components(self, lines: DataFrame) -> DataFrame:
        """Return the `component` of each `line` that is similar to at least one other line."""
        crowded = materialize(lines.filter("crowded"))
        common = materialize(
            self._pooled(self._pieces(crowded, self._common_numbers()))
        )
        passes = (
            materialize(self._candidates(lines, common, *bounds))
            for bounds in _balanced_length_ranges(lines)
        )
        candidates = reduce(DataFrame.union, passes)
        nodes = candidates.select(
            explode(array_compact(array("a", "b"))).alias("line"),
            isnull("a").alias("holder"),
        )
        node_flags = nodes.groupBy("line").agg(F.max("holder").alias("holder"))
        candidate_lines = materialize(
            lines.join(node_flags.hint("shuffle_hash"), "line")
        )
        hot_key_lines = materialize(candidate_lines.filter("holder"))
        clusters = self._floods(crowded)
        rare_word_edges = self._crowd_links(
            self._rarest_words(hot_key_lines, clusters), hot_key_lines
        )
        edges = self._verified(candidates.dropna(), candidate_lines).union(
            rare_word_edges
        )
        components = connected_components(
            edges.union(clusters.filter(col("line") != col("flood")))
        )
        return components.select(col("node").alias("line"), "component")

    def _candidates(
        self, lines: DataFrame, common: DataFrame, min_words: int, max_words: int
    ) -> DataFrame:
        """Return candidate pairs where `b` has `min_words` to `max_words` words and at least `needed` pieces of `a`.

        Each frequent piece is looked up once for all crowded lines. Lines with enough matches get a null `a`.
        """
        n_words = col("n_words")
        is_pooled = isnull("a")
        max_edits = self._edits(n_words)
        query_lines = lines.filter(
            (max_edits > 0)
            & (n_words >= min_words)
            & (n_words - max_edits <= max_words)
        )
        indices = self._piece_numbers()
        rare_pieces = self._pieces(
            query_lines,
            when(F.size("common") == 0, indices).otherwise(
                array_except(indices, "common")
            ),
        )
        pooled_pieces = common.filter(
            (col("reach.shortest") <= max_words) & (col("reach.longest") >= min_words)
        )
        lookup = rare_pieces.drop("band").unionByName(
            pooled_pieces, allowMissingColumns=True
        )
        joined = self._windows(
            lines.filter(n_words.between(min_words, max_words))
        ).join(lookup.hint("shuffle_hash"), "run")
        matches = joined.filter(
            when(is_pooled, _in_pooled_range()).when(
                col("a") != col("b"), self._in_reach()
            )
        )
        has_min_span = F.max("at") - F.min("at") >= zeroifnull(F.min("reach.span"))
        is_candidate = ((count("*") >= F.min("needed")) & has_min_span).alias("enough")
        return (
            matches.groupBy("a", "b")
            .agg(is_candidate)
            .filter("enough")
            .select("a", "b")
        )

    def _pooled(self, pieces: DataFrame) -> DataFrame:
        """Aggregate pieces by hash (`run`) and candidate length band, keeping the lowest `needed` and widest `reach`.

        `reach` bounds a candidate's length, the position of the piece in it, and the `span` between its first and last
        unchanged pieces. This filters out most chance matches on frequent pieces, whose share grows with the corpus.
        """
        n_words, piece = col("n_words"), col("piece")
        max_edits = self._edits(n_words)
        start = piece * self._width(n_words)
        n_after = self._n_pieces(n_words) - 1 - piece
        bounds = struct(
            "band",
            F.min(n_words - max_edits).alias("shortest"),
            F.max(n_words).alias("longest"),
            F.min(start - least(piece, max_edits)).alias("earliest"),
            F.max(start + least(piece, n_after, shiftright(max_edits, 1))).alias(
                "latest"
            ),
            F.min((self._n_spared(n_words) - 1) * self._width(n_words)).alias("span"),
        )
        grouped = pieces.withColumn("band", explode(self._partner_bands())).groupBy(
            "run", "band"
        )
        return grouped.agg(
            F.min(self._n_spared(n_words)).alias("needed"), bounds.alias("reach")
        ).drop("band")

    def _pieces(self, lines: DataFrame, indices: Column) -> DataFrame:
        """Return one row per `piece` in `indices`, with the hash of its words in `run`."""
        pieces = lines.withColumn("piece", explode(indices))
        piece_hash = xxhash64(self._piece_words()).alias("run")
        return pieces.select(
            piece_hash, col("line").alias("a"), "n_words", "piece", "needed", "band"
        )

    def _windows(self, lines: DataFrame) -> DataFrame:
        """Return the hash (`run`) and offset (`at`) of each word n-gram as wide as a longer similar line's pieces."""
        n_words = col("n_words")
        width = col("width")
        offset = col("at")
        candidate_lengths = sequence(
            n_words, _int_div(n_words.cast("long") * 100, lit(self._min_percent))
        )
        all_max_width = (
            n_words.cast("long") * (100 - _PIECE_WORDS * (100 - self._min_percent))
            >= 100 * _PIECE_WORDS
        )
        distinct_widths = array_distinct(
            transform(candidate_lengths, lambda length: self._width(length))
        )
        widths = when(all_max_width, array(lit(_PIECE_WORDS))).otherwise(
            distinct_widths
        )
        with_width = lines.withColumn("width", explode(widths))
        offsets = sequence(
            lit(0), _int_div(F.length("spelling"), lit(_BYTES_PER_WORD)) - width
        )
        ngrams = with_width.filter(width <= n_words).withColumn("at", explode(offsets))
        ngram_hash = xxhash64(_slice_words(offset, width)).alias("run")
        return ngrams.select(
            ngram_hash, col("line").alias("b"), n_words.alias("length"), offset
        )

    def _in_reach(self) -> Column:
        """Check that an n-gram passes the length filter and is at an offset the allowed edits could shift the piece to.

        As in Pass-Join (Li, Deng, Wang and Feng, 2011), enough of the unchanged pieces have no more edits on either
        side than there are pieces on that side.
        """
        n_words, piece = col("n_words"), col("piece")
        max_edits = self._edits(n_words)
        length_diff = n_words - col("length")
        n_after = self._n_pieces(n_words) - 1 - piece
        slack = shiftright(max_edits - length_diff, 1)
        start = piece * self._width(n_words)
        return (
            self._fits_in_length()
            & (
                col("at")
                >= start - least(piece, length_diff + n_after, length_diff + slack)
            )
            & (col("at") <= start + least(piece, n_after - length_diff, slack))
        )

    def _floods(self, crowded: DataFrame) -> DataFrame:
        """Pre-cluster near-duplicate lines, returning each clustered `line` and its cluster id (`flood`).

        Lines of similar length whose frequent pieces share a MinHash are compared only with their bucket's most typical
        line. This connects most of a cluster in linear time, and the full search then skips the pairs within it.
        """
        n_words, piece = col("n_words"), col("piece")
        width = self._width(n_words)
        rarity_score = (n_words - 2 * width * F.size("common")).alias("oddness")
        pieces = crowded.select(
            "*", rarity_score, posexplode(self._common_numbers()).alias("nth", "piece")
        )
        max_shift = when(
            get("common", col("nth") + 1) == piece + 1, width - 1
        ).otherwise(0)
        ngrams = [
            _slice_words(piece * width + least(lit(i), max_shift), width)
            for i in range(_PIECE_WORDS)
        ]
        hashed = pieces.withColumn("run", explode(array(*map(xxhash64, ngrams))))
        min_hashes = array(
            *(F.min(xxhash64(lit(seed), "run")) for seed in range(_MIN_HASHES))
        )
        signatures = hashed.groupBy("line", "n_words", "band", "copies", "oddness").agg(
            min_hashes.alias("key")
        )
        banded = signatures.withColumn("band", explode(self._partner_bands()))
        buckets = materialize(banded.withColumn("key", explode("key")))
        representative = F.min(struct("oddness", -col("copies"), "line"))["line"].alias(
            "b"
        )
        joined = buckets.join(
            materialize(buckets.groupBy("key", "band").agg(representative)),
            ["key", "band"],
        )
        pairs = joined.select(col("line").alias("a"), "b").filter(col("a") != col("b"))
        components = connected_components(
            self._verified(materialize(pairs.distinct()), crowded)
        )
        return components.select(
            col("node").alias("line"), col("component").alias("flood")
        )

    def _rarest_words(self, lines: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return each line's rarest words, enough to exceed its edit budget, with their `first` and `last` positions.

        `rarer` counts the words of the line that rank before this `word` by rarity. For a word that occurs once in the
        line, `before` encodes the previous word in that ranking and its relative offset.
        """
        clustered = lines.join(clusters, "line", "left").withColumn(
            "owner", coalesce("flood", "line")
        )
        line_columns = ["line", "n_words", "band", "owner", "crowded"]
        encoded_words = clustered.select(
            *line_columns, posexplode(split(col("spelling").cast("string"), ""))
        )
        by_word = encoded_words.groupBy(*line_columns, F.ascii("col").alias("word"))
        words = materialize(
            by_word.agg(
                F.min("pos").alias("first"), F.max("pos").alias("last"), _count("times")
            )
        )
        ranked = words.join(
            materialize(words.groupBy("word").agg(_count("n_holders"))), "word"
        )
        by_rarity = Window.partitionBy("line").orderBy("n_holders", "word")
        running_count = F.sum("times").over(
            by_rarity.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        prev_offset = (lag("first").over(by_rarity) - col("first")).cast("long")
        prev_word_key = when(
            col("times") == 1, prev_offset * _CODE_POINTS + lag("word").over(by_rarity)
        )
        ranked = ranked.withColumns(
            {"rarer": running_count - col("times"), "before": prev_word_key}
        )
        return materialize(
            ranked.filter(col("rarer") <= self._edits(col("n_words"))).drop(
                "times", "n_holders"
            )
        )

    def _crowd_links(self, words: DataFrame, lines: DataFrame) -> DataFrame:
        """Return enough similar pairs to connect all clusters that are linked by a pair with a crowded `a`.

        `owners` holds the two cluster ids; an unclustered line is its own cluster. Lines of a cluster look up a shared
        rare word once per line length, and only their representative is compared with each matching `b`. The other
        lines are paired with `b` only if the two clusters are still disconnected.
        """
        group_keys = ["word", "band", "owner", "n_words"]
        stat_columns = ["rarer", "first", "last", "before"]
        banded = words.filter("crowded").withColumn(
            "band", explode(self._partner_bands())
        )
        per_line = banded.select(
            *group_keys,
            col("line").alias("a"),
            *(col(name).alias(f"a_{name}") for name in stat_columns),
        )
        same_prev_word = (count("a_before") == count("*")) & (
            F.min("a_before") == F.max("a_before")
        )
        per_group = per_line.groupBy(group_keys).agg(
            min_by("a", "a_rarer").alias("a"),
            *(F.min(name).alias(name) for name in ("a_rarer", "a_first")),
            F.max("a_last").alias("a_last"),
            when(same_prev_word, F.min("a_before")).alias("a_before"),
            _count("n_seekers"),
        )
        b_words = words.selectExpr(
            "word",
            "band",
            "line AS b",
            "owner AS other",
            "n_words AS length",
            *stat_columns,
        )
        joined = b_words.join(materialize(per_group), ["word", "band"]).filter(
            col("owner") != col("other")
        )
        cluster_pair = sort_array(array("owner", "other"))
        candidates = materialize(
            joined.filter(self._may_be_rarest_match()).withColumn(
                "owners", cluster_pair
            )
        )
        edges = self._bridges(candidates, lines)

        unlinked = candidates.filter(col("n_seekers") > 1).join(
            edges.select("owners"), "owners", "anti"
        )
        members = unlinked.select(
            *group_keys, col("a").alias("tried"), "b", "length", *stat_columns
        ).join(per_line, group_keys)
        remaining = members.filter(
            (col("a") != col("tried")) & self._may_be_rarest_match()
        )
        return edges.select("a", "b").union(
            self._verified(remaining.select("a", "b").distinct(), lines)
        )

    def _bridges(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Link cluster pairs (`owners`) by verifying the best candidate of each, then all the others if it fails."""
        best = pairs.groupBy("owners").agg(
            F.min(struct(_edit_distance_lower_bound(), "a", "b")).alias("pair")
        )
        best_pairs = materialize(best.select("owners", "pair.a", "pair.b"))
        edges = materialize(self._verified(best_pairs, lines))
        remaining = pairs.join(edges.select("owners"), "owners", "anti").join(
            best_pairs.select("a", "b"), ["a", "b"], "anti"
        )
        return edges.union(
            materialize(
                self._verified(remaining.select(best_pairs.columns).distinct(), lines)
            )
        )

    def _may_be_rarest_match(self) -> Column:
        """Check if this can be the rarest unchanged word. Lines with equal `before` already matched on a rarer one."""
        is_new_pair = coalesce(col("before") != col("a_before"), lit(True))
        return (
            self._fits_in_length()
            & is_new_pair
            & (_edit_distance_lower_bound() <= self._edits(col("n_words")))
        )

    def _fits_in_length(self) -> Column:
        """Check that `b` is shorter than `a` by at most the edit budget, or has the same length and a higher id."""
        diff = col("n_words") - col("length")
        return when(diff == 0, col("a") < col("b")).otherwise(
            diff.between(1, self._edits(col("n_words")))
        )

    def _partner_bands(self) -> Column:
        return sequence(
            _length_band(col("n_words") - self._edits(col("n_words"))), "band"
        )

    def _piece_numbers(self) -> Column:
        return sequence(
            lit(0),
            _int_div(
                F.length("spelling"), _BYTES_PER_WORD * self._width(col("n_words"))
            )
            - 1,
        )

    def _common_numbers(self) -> Column:
        return array_intersect(self._piece_numbers(), "common")

    def _piece_words(self) -> Column:
        width = self._width(col("n_words"))
        return _slice_words(col("piece") * width, width)

    def _edits(self, n_words: Column) -> Column:
        """Return the edit budget: the maximum edit distance to a similar line of equal or shorter length."""
        return _int_div(n_words.cast("long") * (100 - self._min_percent), lit(100))

    def _width(self, n_words: Column) -> Column:
        """Return the number of words per piece, chosen so that the piece count exceeds the edit budget."""
        return least(lit(_PIECE_WORDS), _int_div(n_words, self._edits(n_words) + 1))

    def _n_pieces(self, n_words: Column) -> Column:
        return _int_div(n_words, self._width(n_words))

    def _n_spared(self, n_words: Column) -> Column:
        """Return the minimum number of pieces that appear unchanged in a similar line."""
        return self._n_pieces(n_words) - self._edits(n_words)

    def _verified(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the pairs that meet the edit similarity threshold.

        Edit distance takes quadratic time. For long lines, the sum of the distances between corresponding segments is
        a much cheaper upper bound that is usually enough to accept a pair. Shorter segments are tried first.
        """
        encoded = lines.select("line", col("spelling").cast("string"))
        joined = pairs.join(encoded.toDF("a", "one"), "a").join(
            encoded.toDF("b", "other"), "b"
        )
        max_length = (
            f"(greatest(octet_length(one), octet_length(other)) div {_BYTES_PER_WORD})"
        )
        max_edits = f"int({max_length} * {100 - self._min_percent} div 100)"
        fast_checks = (
            (expr(max_length) > 2 * size)
            & (_segmented_edit_distance(size) <= expr(max_edits))
            for size in _SEGMENT_SIZES
        )
        return joined.filter(
            reduce(or_, fast_checks)
            | expr(f"levenshtein(one, other, {max_edits}) >= 0")
        ).select(pairs.columns)


def _balanced_length_ranges(lines: DataFrame) -> list[tuple[int, int]]:
    """Return ascending (min, max) line length ranges that each cover roughly the same number of words."""
    bands = (
        lines.groupBy("band")
        .agg(F.min("n_words"), F.max("n_words"), F.sum("n_words").alias("size"))
        .collect()
    )
    total = sum(band["size"] for band in bands)
    running_total = 0
    ranges = {}
    for _, min_words, max_words, size in sorted(bands):
        ranges.setdefault((running_total + size // 2) * _PASSES // total, []).extend(
            (min_words, max_words)
        )
        running_total += size
    return [(lengths[0], lengths[-1]) for lengths in ranges.values()] or [(0, 0)]


def _segmented_edit_distance(size: int) -> Column:
    """Sum the edit distances between corresponding `size`-word segments of the `one` and `other` columns."""
    segments = (
        regexp_extract_all(column, lit(f".{{1,{size}}}"), 0)
        for column in ("one", "other")
    )
    distances = zip_with(
        *segments, lambda x, y: levenshtein(concat_ws("", x), concat_ws("", y))
    )
    return aggregate(distances, lit(0), lambda acc, x: acc + x)


def _in_pooled_range() -> Column:
    bounds, length = col("reach"), col("length")
    offset_in_range = col("at").between(bounds["earliest"], bounds["latest"])
    return (
        length.between(bounds["shortest"], bounds["longest"])
        & offset_in_range
        & (_length_band(length) == bounds["band"])
    )


def _edit_distance_lower_bound() -> Column:
    """Return a lower bound on the edit distance, assuming the lines matched on their rarest unchanged word.

    Each rarer word in either line costs one edit, as does each position the matched word has shifted beyond what the
    length difference accounts for.
    """
    length_diff = col("n_words") - col("length")
    shift = greatest(
        lit(0), col("first") - col("a_last"), col("a_first") - col("last") - length_diff
    )
    return greatest("a_rarer", col("rarer") + length_diff) + shift


def _length_band(n_words: Column) -> Column:
    return log(_BAND_GROWTH, n_words).cast("int")


def _count(name: str) -> Column:
    return count("*").alias(name)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor).cast("int")


def _slice_words(start: Column, width: Column) -> Column:
    return substring("spelling", _BYTES_PER_WORD * start + 1, _BYTES_PER_WORD * width)


def _with_lines(texts: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(texts, {"lines": split("text", "\n")})


def _words(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(WORD_PATTERN), 0)


def _encode_words_as_chars(words: Column) -> Column:
    """Pack 19 bits of each word's hash into a four-byte UTF-8 character, so `levenshtein` counts word-level edits."""
    characters = transform(
        words,
        lambda word: F.hex(xxhash64(word).bitwiseAND(0x023F3F3F).bitwiseOR(0xF1808080)),
    )
    return unhex(concat_ws("", characters))
