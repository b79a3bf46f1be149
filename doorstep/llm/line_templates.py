"""Template-based boilerplate line removal, using only DataFrame functions.

Lines are parsed like log messages, with a fixed-depth parse tree (He et al., 2017): first by token
count, then by leading tokens. Within a leaf, lines that share an anchor token take a majority vote
at each position: a majority token is constant, and a position with no majority is a variable
field, however often each of its values occurs. Using counts rather than arrival order makes the
templates independent of how the corpus is partitioned.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    element_at,
    explode,
    forall,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from doorstep.llm.frames import (
    Workspace,
    join_stored,
    let,
    repartition_if_small,
    text_or_empty,
    select_texts,
)
from doorstep.operators.lookup import (
    lookup_join,
    materialize_and_measure,
    measure_materialized,
)

WILDCARD = "<*>"
# Tokens treated as variable up front: numbers, dates, identifiers, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"

_LINE_KEYS = ["doc_id", "text_hash", "line_no"]
_VARIANT_KEYS = ["leaf", "variant"]
# Minimum positions at which a line must match a template, and minimum documents it must recur in.
_THRESHOLD_COLUMNS = ["quorum", "needed"]


@dataclass(frozen=True)
class TemplateTree:
    """Finds line templates that recur in at least ``min_docs`` documents.

    Lines over ``long_tokens`` tokens do not recur by chance, so ``long_docs`` documents suffice.

    Text is split into lines on line feeds and into tokens on whitespace. The tree branches on the
    first ``depth`` tokens. A line counts towards every template in its leaf whose constants it
    matches in at least a ``min_constant`` fraction of its positions; masked variable tokens match
    each other. Edited copies are therefore grouped with their original, while prose that only
    shares a prefix is kept.
    """

    min_docs: int = 5
    depth: int = 3
    min_constant: float = 0.7
    long_tokens: int = 50
    long_docs: int = 2

    def templates(self, docs: DataFrame) -> DataFrame:
        """Return each recurring ``template`` with ``n_docs`` and its lowest id as ``first_doc``."""
        return self._mine(docs, Workspace(docs.sparkSession, "templates"))[0].drop(
            "template_id"
        )

    def drop_lines(self, docs: DataFrame, keep_first: bool = False) -> DataFrame:
        """Return ``docs`` with lines that match a recurring template removed from ``text``.

        With ``keep_first``, a template's lines are kept in the first document that contains it, so
        one copy of widely duplicated text remains. Adds ``n_lines`` and ``n_dropped``, overwriting
        any existing columns with those names; all rows and all other columns are preserved.

        Blank lines are always kept, and null text stays null with zero lines. Rows with a null id
        are unchanged. Each id counts as one document, however many rows or lines repeat it.
        """
        workspace = Workspace(docs.sparkSession, "templates")
        recurring, line_matches = self._mine(docs, workspace)
        first_docs = measure_materialized(recurring.select("template_id", "first_doc"))
        dropped = lookup_join(line_matches, first_docs, ["template_id"], "inner")
        if keep_first:
            dropped = dropped.filter(col("doc_id") != col("first_doc"))
        dropped_per_doc = workspace.store(
            dropped.groupBy("doc_id", "text_hash").agg(
                collect_set("line_no").alias("dropped")
            )
        )
        workspace.release(recurring, line_matches)

        def rebuild_text(lines: Column) -> Column:
            kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
            return array_join(
                transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        text = col("row.text")
        is_unchanged = col("dropped").isNull()
        cleaned = (
            col("row")
            .withField(
                "text",
                when(is_unchanged, text).otherwise(
                    let(split(text, "\n"), rebuild_text)
                ),
            )
            .withField(
                "n_lines", zeroifnull(regexp_count(text, lit("\n")) + 1).cast("long")
            )
            .withField("n_dropped", zeroifnull(array_size("dropped")).cast("long"))
        )
        keyed = docs.select(
            struct("*").alias("row"),
            "doc_id",
            xxhash64(text_or_empty()).alias("text_hash"),
        )
        joined = join_stored(keyed, dropped_per_doc, ["doc_id", "text_hash"])
        return joined.select(cleaned.alias("row")).select("row.*")

    def _mine(
        self, docs: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the recurring templates and the ``template_id`` of every matched line."""
        lines = workspace.store(self._parsed_lines(docs))
        leaf_counts = lines.groupBy("leaf", "needed").count()
        frequent_leaves = leaf_counts.filter(col("count") >= col("needed")).select(
            "leaf"
        )
        candidates = workspace.store(
            lookup_join(lines, frequent_leaves, ["leaf"], "left_semi")
            .select(
                *_LINE_KEYS,
                "leaf",
                let(_tokenize(col("line")), _mask_line).alias("masked"),
            )
            .withColumn("variant", xxhash64("masked"))
        )
        workspace.release(lines)
        variants = workspace.store(
            candidates.groupBy("leaf", "variant", "masked").agg(
                count_distinct("doc_id").alias("n_docs")
            )
        )
        templates = self._generalised(variants, workspace)
        line_matches = workspace.store(
            lookup_join(
                candidates,
                measure_materialized(templates.drop("template")),
                ["leaf", "variant"],
                "inner",
            ).select(*_LINE_KEYS, "template_id")
        )
        recurring = workspace.store(
            line_matches.groupBy("template_id")
            .agg(
                count_distinct("doc_id").alias("n_docs"),
                F.min("doc_id").alias("first_doc"),
            )
            .join(templates.select("template_id", "template").distinct(), "template_id")
            .filter(col("n_docs") >= self._needed(split("template", " ")))
            .select("template_id", "template", "n_docs", "first_doc")
        )
        workspace.release(candidates, variants, templates)
        return recurring, line_matches

    def _needed(self, tokens: Column) -> Column:
        """Return the minimum document count for a line with these tokens to be recurring."""
        is_long = size(tokens) > self.long_tokens
        return when(is_long, min(self.long_docs, self.min_docs)).otherwise(
            self.min_docs
        )

    def _parsed_lines(self, docs: DataFrame) -> DataFrame:
        """Return every non-blank line with its parse tree ``leaf``."""

        def assign_leaf(tokens: Column) -> Column:
            leaf_id = xxhash64(
                size(tokens), transform(F.slice(tokens, 1, self.depth), _mask_token)
            )
            return struct(leaf_id.alias("leaf"), self._needed(tokens).alias("needed"))

        numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
        return (
            repartition_if_small(select_texts(docs))
            .withColumn("text_hash", xxhash64("text"))
            .select("doc_id", "text_hash", numbered_lines)
            .filter(col("line").rlike(r"\S"))
            .select("*", inline(array(let(_tokenize(col("line")), assign_leaf))))
        )

    def _generalised(self, variants: DataFrame, workspace: Workspace) -> DataFrame:
        """Pair each distinct line with every template it matches."""
        large_leaves = materialize_and_measure(
            variants.groupBy("leaf").count().filter("count > 2").select("leaf")
        )
        matches = self._paired(
            lookup_join(variants, large_leaves, ["leaf"], "left_anti")
        )
        if large_leaves.figures.n_rows:
            large_leaf_variants = lookup_join(
                variants, large_leaves, ["leaf"], "left_semi"
            )
            matches = matches.unionByName(self._elected(large_leaf_variants, workspace))
        return workspace.store(
            matches.withColumn("template_id", unhex(md5("template")))
        )

    def _quorum(self, tokens: Column) -> Column:
        return greatest(ceil(size(tokens) * self.min_constant - 1e-9), lit(1))

    def _paired(self, variants: DataFrame) -> DataFrame:
        """Assign templates in leaves with one or two distinct lines, without exploding tokens.

        Two matching lines share a template: the more frequent line, or their common tokens on a tie.
        """
        line = struct("n_docs", "variant", "masked")
        pairs = variants.groupBy("leaf").agg(
            F.min(line).alias("minor"), F.max(line).alias("major")
        )
        minor = split("minor.masked", " ")
        major = split("major.masked", " ")

        def build_shared_template(common_tokens: Column) -> Column:
            is_tie = col("minor.n_docs") == col("major.n_docs")
            tie_template = when(is_tie, array_join(common_tokens, " ", WILDCARD))
            is_match = size(array_compact(common_tokens)) >= self._quorum(common_tokens)
            return when(is_match, coalesce(tie_template, "major.masked"))

        common_tokens = zip_with(
            minor, major, lambda left, right: when(left == right, left)
        )
        is_distinct = col("minor.variant") != col("major.variant")
        return (
            pairs.withColumn(
                "shared", when(is_distinct, let(common_tokens, build_shared_template))
            )
            .select("leaf", "shared", inline(array_distinct(array("minor", "major"))))
            .select(*_VARIANT_KEYS, coalesce("shared", "masked").alias("template"))
        )

    def _elected(self, variants: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign templates by majority vote in leaves of any size."""

        def build_field(token: Column, position: Column) -> Column:
            field_id = xxhash64("leaf", position, token)
            return struct(
                position.alias("place"), token.alias("token"), field_id.alias("field")
            )

        tokens = split("masked", " ")
        parsed = variants.select(
            *_VARIANT_KEYS,
            "n_docs",
            self._quorum(tokens).alias("quorum"),
            self._needed(tokens).alias("needed"),
            transform(tokens, build_field).alias("fields"),
        )
        ranked = candidates = workspace.store(_rank_fields_by_support(parsed))
        matches = _match_templates(
            ranked, _build_majority_templates(candidates), workspace
        )
        # A frequent template hides rarer ones in its leaf, so repeat the vote on unmatched lines.
        while not (
            unmatched := workspace.store(_get_unmatched_lines(candidates, matches))
        ).isEmpty():
            candidates = workspace.store(_rank_fields_by_support(unmatched))
            matches = matches.unionByName(
                _match_templates(
                    ranked, _build_majority_templates(candidates), workspace
                )
            )
        remaining = ranked.join(matches, _VARIANT_KEYS, "left_anti")
        matches = matches.unionByName(
            _match_templates(ranked, _build_repeated_templates(remaining), workspace)
        )
        workspace.release(ranked)
        return matches


def _rank_fields_by_support(variants: DataFrame) -> DataFrame:
    """Compute each field's ``support`` among these lines and sort the fields rarest first.

    A line's ``anchor`` is the rarest of its ``quorum`` most frequent fields. If no other line has
    that field, the line cannot match another in enough positions and is filtered out.
    """
    group_columns = [*_VARIANT_KEYS, "n_docs", *_THRESHOLD_COLUMNS]
    fields = variants.select(*group_columns, inline("fields")).drop("support")
    field_support = (
        fields.groupBy("field")
        .agg(F.sum("n_docs").alias("support"))
        .filter("support > 1")
    )
    entry = struct(
        coalesce("support", lit(1)).alias("support"), "place", "token", "field"
    )
    anchor = element_at("fields", -col("quorum").cast("int"))
    return (
        lookup_join(fields, field_support, ["field"])
        .groupBy(*group_columns)
        .agg(sort_array(collect_list(entry)).alias("fields"))
        .filter(anchor.support >= least("needed", lit(2)))
        .withColumn("anchor", anchor.field)
    )


def _build_majority_templates(ranked: DataFrame) -> DataFrame:
    """Build a template per anchor from the majority tokens of the lines containing that field."""
    anchors = ranked.select(col("anchor").alias("field")).distinct()
    line_anchors = lookup_join(
        _explode_field_names(ranked), anchors, ["field"], "left_semi"
    )
    votes = (
        ranked.join(line_anchors.hint("merge"), _VARIANT_KEYS)
        .select(
            col("field").alias("anchor"),
            *_THRESHOLD_COLUMNS,
            "n_docs",
            inline("fields"),
        )
        .groupBy("anchor", *_THRESHOLD_COLUMNS, "support", "place", "token", "field")
        .agg(F.sum("n_docs").alias("votes"))
    )
    winner = F.max(struct("votes", "support", "token", "field")).alias("winner")
    has_majority = (2 * col("winner.votes") > col("voters")).alias("has_majority")
    entry = struct(
        "winner.support", "place", "winner.token", "winner.field", has_majority
    )
    return (
        votes.groupBy("anchor", *_THRESHOLD_COLUMNS, "place")
        .agg(winner, F.sum("votes").alias("voters"))
        .filter(col("voters") >= col("needed"))
        .groupBy("anchor", *_THRESHOLD_COLUMNS)
        .agg(sort_array(collect_list(entry)).alias("fields"))
        .transform(_with_template, lambda field: field.has_majority)
        .select(*_THRESHOLD_COLUMNS, "template", "constants")
        .distinct()
    )


def _get_unmatched_lines(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Return unmatched lines from leaves that gained a template and have support for another."""
    matched_keys = matches.select(*_VARIANT_KEYS, lit(True).alias("settled")).distinct()
    flagged = candidates.join(matched_keys, _VARIANT_KEYS, "left")
    n_unmatched = F.sum(when(isnull("settled"), col("n_docs")))
    should_retry = (bool_or("settled") & (n_unmatched >= F.min("needed"))).alias(
        "again"
    )
    retry_leaves = (
        flagged.groupBy("leaf").agg(should_retry).filter("again").select("leaf")
    )
    return lookup_join(
        flagged.filter(isnull("settled")), retry_leaves, ["leaf"], "left_semi"
    )


def _build_repeated_templates(ranked: DataFrame) -> DataFrame:
    """Build templates from lines that differ only in rare tokens; no majority is required."""
    return (
        _with_template(ranked, lambda field: field.support >= col("needed"))
        .groupBy(*_THRESHOLD_COLUMNS, "template", "constants")
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter(col("n_docs") >= col("needed"))
        .drop("n_docs")
    )


def _with_template(
    rows: DataFrame, is_constant: Callable[[Column], Column]
) -> DataFrame:
    """Derive ``template`` and ``constants`` from ``fields``; drop rows with too few constants."""

    def to_template_token(field: Column) -> Column:
        token = when(is_constant(field), field.token).otherwise(WILDCARD)
        return struct(field.place.alias("place"), token.alias("token"))

    template = array_join(sort_array(transform("fields", to_template_token)).token, " ")
    return rows.withColumns(
        {"template": template, "constants": F.filter("fields", is_constant).field}
    ).filter(size("constants") >= col("quorum"))


def _match_templates(
    ranked: DataFrame, templates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Match lines to templates on at least ``quorum`` constants, dropping infrequent templates.

    Uses prefix filtering: a line missing at most ``k`` constants must contain one of the ``k + 1``
    rarest, so only those are used as join keys.
    """
    templates = workspace.store(templates.withColumn("pattern", xxhash64("constants")))
    if templates.isEmpty():
        return ranked.select(*_VARIANT_KEYS, lit("").alias("template")).limit(0)
    rarest = F.slice(
        "constants", 1, (size("constants") - col("quorum") + 1).cast("int")
    )
    join_keys = templates.select("pattern", explode(rarest).alias("field"))
    pairs = lookup_join(
        _explode_field_names(ranked),
        measure_materialized(join_keys),
        ["field"],
        "inner",
    )
    candidates = ranked.join(
        pairs.drop("field").distinct().hint("merge"), _VARIANT_KEYS
    )
    matches = workspace.store(
        lookup_join(
            candidates,
            measure_materialized(templates.drop(*_THRESHOLD_COLUMNS)),
            ["pattern"],
            "inner",
        )
        .filter(size(array_intersect("fields.field", "constants")) >= col("quorum"))
        .select(*_VARIANT_KEYS, "n_docs", "needed", "pattern", "template")
    )
    workspace.release(templates)
    support_flags = matches.groupBy("pattern").agg(
        (F.sum("n_docs") >= F.min("needed")).alias("enough")
    )
    matches = lookup_join(
        matches, support_flags.filter("enough"), ["pattern"], "left_semi"
    )
    return matches.select(*_VARIANT_KEYS, "template")


def _explode_field_names(ranked: DataFrame) -> DataFrame:
    return ranked.select(*_VARIANT_KEYS, explode("fields.field").alias("field"))


def _tokenize(line: Column) -> Column:
    return array_remove(split(line, r"\s"), "")


def _mask_token(token: Column) -> Column:
    return when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _mask_line(tokens: Column) -> Column:
    """Mask variable tokens unless all are variable, since a row of numbers is real content."""
    only_variables = forall(tokens, lambda token: token.rlike(VARIABLE_TOKEN_PATTERN))
    return array_join(
        when(only_variables, tokens).otherwise(transform(tokens, _mask_token)), " "
    )
