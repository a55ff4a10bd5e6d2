"""URL filtering in pure Spark SQL, using explicit rules with a per-host tree of path templates as the fallback.

Id-like path segments are replaced with placeholders. The tree is then built one level at a time: a branch keeps its
segment only if its labels differ significantly from those of its siblings. All other branches and their subtrees are
merged into the wildcard `*`. A template is rejected if its purity (the fraction of bad pages, smoothed toward its
parent's) is high. The tree is learnt from counts per distinct path shape, and every join on host is salted.
"""

import itertools
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.operators.skew import salted_join
from crewhouse.session import materialize

# Every node is expanded to this depth. Deeper nodes that cannot be split by their labels end in a single wildcard.
PLAIN_LEVELS = 4
# Labelled page count and z-score against its siblings that a branch needs to be split off.
MIN_LABELLED_PAGES = 5
MIN_Z_SCORE = 3.0
# Prior purity for an unknown host, and the weight of a parent's purity as a pseudo-count of labelled pages.
PRIOR_PURITY = 0.1
PRIOR_PAGES = 3.0
REJECT_PURITY = 0.6

# Spam keywords, junk symbols, and the symbol ratio at which a page's text counts as junk.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday loan",
    "pills",
    "porn",
    "viagra",
)
JUNK_SYMBOLS = "!#$%&*|~^"
JUNK_RATIO_THRESHOLD = 0.05


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    examples: DataFrame,
    rules: Sequence[UrlRule] = (),
    reject_purity: float = REJECT_PURITY,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row of `pages`.

    `examples` has a `url` and a `bad` label; null labels are ignored. The longest matching rule takes precedence, and
    `block` wins ties. If no rule matches, a URL is blocked when its purity is at least `reject_purity`; without
    examples, only rules block. A null URL, or one without `://`, gets an empty host and path. There is no URL length
    limit, duplicate rows get the same verdict, and all other input columns are ignored.
    """
    urls = _parse_urls(pages.select("page_id", "url"))
    labelled_urls = _parse_urls(
        examples.select("url", F.col("bad").cast("boolean").cast("int")).dropna(
            subset="bad"
        )
    )
    url_counts = urls.selectExpr(
        "host", "shape", "1 AS pages", "0 AS labelled", "0 AS bad"
    ).unionByName(
        labelled_urls.selectExpr("host", "shape", "0 AS pages", "1 AS labelled", "bad")
    )
    templates = _learn_templates(
        url_counts.groupBy("host", "shape").agg(*_sums("pages", "labelled", "bad"))
    )
    scored_urls = salted_join(
        urls, templates, ["host", "shape"], "pages", "page_id"
    ).withColumn("fit", _first_matching_rule(rules))
    template_verdict = F.when(F.col("purity") >= reject_purity, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return scored_urls.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def label_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label crawled pages for `classify_urls`: a `url` is `bad` if its visible text has a spam word or is junk.

    Pages with null `html` get a null label, and pages with no visible text are labelled bad.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
    page_texts = pages.select(
        "url", F.regexp_replace("html", markup_pattern, " ").alias("shown")
    )
    is_spam = F.col("shown").rlike(
        r"(?i)\b(?:" + "|".join(rf"\Q{word}\E" for word in spam_words) + r")\b"
    )
    symbol_count = F.octet_length("shown") - F.octet_length(
        F.regexp_replace("shown", rf"[\Q{JUNK_SYMBOLS}\E]+", "")
    )
    is_junk = symbol_count >= JUNK_RATIO_THRESHOLD * F.octet_length(F.trim("shown"))
    return page_texts.select(
        "url", (is_junk | is_spam if spam_words else is_junk).alias("bad")
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    """Replace `url` with `host`, `path` and `shape` (the path with placeholders for ids and numbers)."""
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    shape = F.regexp_replace(
        path, r"(?i)(?<=/)(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![^/.])", "{id}"
    )
    shape = F.regexp_replace(shape, "[0-9]+", "{n}")
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": host, "path": path, "shape": shape}).drop("url")


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, rule_exprs = F.col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        rule_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def _learn_templates(shapes: DataFrame) -> DataFrame:
    """Return the `pages` count, `template` and template `purity` for each host and path shape."""
    root_columns = {
        "template": F.lit(""),
        "prior": F.lit(PRIOR_PURITY),
        "depth": F.regexp_count("shape", F.lit("/")),
    }
    shapes = materialize(
        shapes.withColumns(root_columns | {"level": F.lit(0)}), "shapes"
    )
    leaves = []
    for expand in itertools.chain(
        [_extend_templates] * PLAIN_LEVELS,
        itertools.cycle([_skip_to_next_split, _extend_templates]),
    ):
        leaves.append(shapes.filter("depth = level"))
        shapes = shapes.filter("depth > level")
        if shapes.isEmpty():
            break
        shapes = expand(shapes)
    shapes = reduce(DataFrame.unionByName, leaves)
    template_stats = _aggregate_shapes(shapes, "host", "template").select(
        "host", "template", "rows", _smoothed_purity().alias("purity")
    )
    shape_templates = shapes.select("host", "shape", "pages", "template")
    scored_shapes = salted_join(
        shape_templates,
        materialize(template_stats, "purities"),
        ["host", "template"],
        "rows",
        "shape",
    )
    return materialize(scored_shapes.drop("rows"), "templates")


def _extend_templates(shapes: DataFrame) -> DataFrame:
    """Append the next segment or a wildcard to each shape's template, using the parent's purity as the new prior."""
    shapes = shapes.withColumn(
        "segment", F.split_part("shape", F.lit("/"), F.col("level") + 2)
    )
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    parents = _aggregate_shapes(shapes, *node_keys).select(
        *node_keys, "rows", "labelled", "bad", _smoothed_purity()
    )
    parents = materialize(
        parents.toDF(*node_keys, "all_rows", "all_labelled", "all_bad", "purity"),
        "parents",
    )
    branches = salted_join(
        _aggregate_shapes(shapes, *branch_keys),
        parents,
        node_keys,
        "all_rows",
        "segment",
    )
    child_template = F.concat(
        "template",
        F.lit("/"),
        F.when(_is_significant_split(), F.col("segment")).otherwise("*"),
    )
    children = materialize(
        branches.select(*branch_keys, "rows", "purity", child_template.alias("child")),
        "branches",
    )
    extended = salted_join(shapes, children, branch_keys, "rows", "shape").drop(
        "template", "prior", "segment", "rows"
    )
    extended = extended.withColumnsRenamed({"child": "template", "purity": "prior"})
    return materialize(extended.withColumn("level", F.col("level") + 1), "shapes")


def _skip_to_next_split(shapes: DataFrame) -> DataFrame:
    """Append wildcards up to the next level with a significant split, so long paths need no extra passes."""
    node_keys = ["host", "template"]
    layer_keys = ["host", "template", "at"]
    exploded_path = F.posexplode(F.split("shape", "/")).alias("at", "segment")
    segments = (
        shapes.filter("labelled > 0")
        .select(*node_keys, "level", "labelled", "bad", exploded_path)
        .filter("at > level")
    )
    branches = materialize(
        segments.groupBy(*layer_keys, "segment").agg(*_sums("labelled", "bad")),
        "branches",
    )
    layers = branches.groupBy(*layer_keys).agg(F.count("*"), *_sums("labelled", "bad"))
    layers = materialize(
        layers.toDF(*layer_keys, "all_rows", "all_labelled", "all_bad"), "layers"
    )
    splits = salted_join(branches, layers, layer_keys, "all_rows", "segment").filter(
        _is_significant_split()
    )
    nodes = _aggregate_shapes(shapes, *node_keys).join(
        splits.groupBy(*node_keys).agg(F.min("at").alias("split")), node_keys, "left"
    )
    is_splittable = (F.col("labelled") > MIN_LABELLED_PAGES) & F.col("bad").between(
        1, F.col("labelled") - 1
    )
    nodes = materialize(
        nodes.select(
            *node_keys,
            "rows",
            "split",
            is_splittable.alias("mixed"),
            _smoothed_purity().alias("purity"),
        ),
        "nodes",
    )

    depth = F.when(F.col("mixed"), F.col("depth")).otherwise(F.col("level") + 1)
    level = F.least(F.col("split") - 1, depth)
    template = F.concat("template", F.repeat(F.lit("/*"), level - F.col("level")))
    prior = F.when(level > F.col("level"), F.col("purity")).otherwise(F.col("prior"))
    extended = salted_join(shapes, nodes, node_keys, "rows", "shape")
    extended = extended.withColumns(
        {"depth": depth, "level": level, "template": template, "prior": prior}
    )
    return materialize(extended.select(*shapes.columns), "shapes")


def _is_significant_split() -> Column:
    labelled, bad = F.col("labelled"), F.col("bad")
    sibling_labelled = F.col("all_labelled") - labelled
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    rate_diff = F.try_divide(bad, labelled) - F.try_divide(
        F.col("all_bad") - bad, sibling_labelled
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(F.try_divide("all_labelled", labelled), sibling_labelled)
    )
    return (labelled >= MIN_LABELLED_PAGES) & (
        rate_diff * rate_diff > MIN_Z_SCORE**2 * variance
    )


def _aggregate_shapes(shapes: DataFrame, *keys: str) -> DataFrame:
    prior = F.max("prior").alias("prior")
    return shapes.groupBy(*keys).agg(
        F.count("*").alias("rows"), prior, *_sums("labelled", "bad")
    )


def _smoothed_purity() -> Column:
    return (F.col("bad") + PRIOR_PAGES * F.col("prior")) / (
        F.col("labelled") + PRIOR_PAGES
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]
