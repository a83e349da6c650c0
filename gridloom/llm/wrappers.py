"""Extract the main text of web pages using per-host wrapper induction.

1. Each page is parsed once into a layout tree and its text blocks.
2. A host's most frequent tree is its first *template*; the most frequent unmatched tree becomes
   the next. Each page is aligned with its template by simple tree matching, which assigns every
   block to a *slot*.
3. Texts are counted per slot across all pages. A text that nearly always fills its slot is
   *constant* (template boilerplate). A slot's *weight* is its share of the variable text.
4. A page's article is the subtree that scores highest on slot weights and its own variable text.

No task collects all of a host's pages: counts use distributed aggregation, and pages are joined to
a single wrapper row per host.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from gridloom.llm.dom import parse_page
from gridloom.llm.frames import limit_arrow_batch_size, map_rows, settle
from gridloom.llm.tree_matching import Tree, align
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import first_seen, union_all
from gridloom.workspace import delete_materialized

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_PAGE_SCHEMA = "page_id bigint, url string"

_HEADLINE = "#h1"
_NODE_BITS = 32
_LAYOUT_CACHE_SIZE = 64
# Vote multipliers: the host's slot weights relative to a page's own text, and a container with
# the headline relative to one without.
_HOST_VOTE_WEIGHT = 2
_HEADLINE_VOTE_WEIGHT = 4


class WrapperRules(NamedTuple):
    """Thresholds for detecting constant text, and the template limit per host.

    A text is constant if it appears in the same slot on at least ``min_pages`` distinct pages, a
    fraction ``of_slot`` of the pages that fill the slot, and a fraction ``of_host`` of the host's
    pages. With ``max_templates``, this bounds the wrapper size to a multiple of the page size.
    """

    min_pages: int = 2
    of_slot: float = 0.8
    of_host: float = 0.05
    max_templates: int = 8


DEFAULT_RULES = WrapperRules()


def _match_first_template(tree: Tree, templates: Iterable[str]) -> dict[int, int]:
    """Map nodes to slots using the first template that matches over half of the smaller tree.

    A slot packs the template index into its upper bits and the node index into its lower bits.
    """
    for index, template in enumerate(map(Tree, templates)):
        matches = align(tree, template)
        if 2 * len(matches) > min(len(tree), len(template)):
            return {
                node: index << _NODE_BITS | match for node, match in matches.items()
            }
    return {}


class _PageLayout:
    """A page's layout tree, aligned with one of its host's templates if any matches."""

    def __init__(self, tree: str, *templates: str):
        self.tree = Tree(tree)
        self.partners = _match_first_template(self.tree, templates)
        self.slots = [self.partners.get(0, -1)]
        self.articles = [None]
        for node, (parent, label) in list(
            enumerate(zip(self.tree.parents, self.tree.labels))
        )[1:]:
            # Unmatched nodes get a negative slot, hashed from their label and the parent's slot.
            fallback_slot = ~zlib.crc32(f"{self.slots[parent]} {label}".encode())
            self.slots.append(self.partners.get(node, fallback_slot))
            is_article = label.partition(".")[0] == "article"
            self.articles.append(node if is_article else self.articles[parent])

    def expected_shares(self, weights: dict[int, float]) -> dict[int, float]:
        """Return each matched leaf's share of the variable text across the template's pages."""
        template_id = self.slots[0] >> _NODE_BITS
        total = sum(
            weight
            for slot, weight in weights.items()
            if slot >> _NODE_BITS == template_id
        )
        return {
            node: weights[slot] / total
            for node, slot in self.partners.items()
            if slot in weights
        }

    def article(self, leaf_scores: list[float]) -> range:
        """Return the article's node range, given each leaf's variable-text score."""
        votes, headline_containers = Counter(), []
        for leaf, score in enumerate(leaf_scores):
            if score and self.tree.labels[leaf] == _HEADLINE:
                headline_containers.append(self._wholes[self.tree.parents[leaf]])
            elif score:
                votes[self._wholes[self.tree.parents[leaf]]] += score
        for container in dict.fromkeys(headline_containers):
            votes[container] *= _HEADLINE_VOTE_WEIGHT
        return self.tree.subtree(max(votes, key=votes.get, default=0))

    @cached_property
    def _wholes(self) -> list[int]:
        """Each node's container. Sections, tables and similar siblings roll up to their parent's."""
        signatures = list(map(self._kind_of, range(len(self.tree))))
        signature_counts = Counter(signatures)
        containers = [0]
        for node in range(1, len(self.tree)):
            tag = self.tree.labels[node].partition(".")[0]
            is_fragment = signature_counts[signatures[node]] > 1 or tag in (
                "section",
                "table",
            )
            container = containers[self.tree.parents[node]] if is_fragment else node
            containers.append(self.articles[node] or container)
        return containers

    def _kind_of(self, node: int) -> tuple:
        """Return a signature shared by text-only siblings with the same label.

        Nodes with a class may contain any text blocks; those without only plain text or cells.
        """
        labels = self.tree.labels
        children = self.tree.children[node]
        if "." in labels[node]:
            is_text_only = all(labels[child].startswith("#") for child in children)
        else:
            is_text_only = all(labels[child] in ("#text", "#td") for child in children)
        return (
            (self.tree.parents[node], labels[node])
            if children and is_text_only
            else (node,)
        )


def _read(pages: Iterable[tuple]) -> Iterator[tuple]:
    return ((page_id, url, *parse_page(html)) for page_id, url, html in pages)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``host``, ``tree`` and blocks. A missing host becomes a hash of the text."""
    limit_arrow_batch_size(pages.sparkSession)
    utf8_exprs = (
        f"make_valid_utf8(string({name})) AS {name}" for name in ("url", "html")
    )
    schema = f"{_PAGE_SCHEMA}, tree string, leaves array<int>, texts array<string>"
    parsed_df = map_rows(
        pages.selectExpr("bigint(page_id) AS page_id", *utf8_exprs), _read, schema
    )
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    return settle(
        parsed_df.withColumns(
            {
                "host": coalesce(host, concat(lit("#"), xxhash64("texts"))),
                "digests": transform("texts", lambda text: xxhash64(text)),
                "lengths": transform("texts", lambda text: F.length(text)),
            }
        )
    )


def _filter_unmatched_trees(rows: Iterable[tuple]) -> Iterator[tuple]:
    for host, tree, count, template in rows:
        if not _match_first_template(Tree(tree), [template]):
            yield host, tree, count


def _induce_templates(pages: DataFrame, rules: WrapperRules) -> Lookup:
    """Return the ``templates`` and ``n_pages`` of each host with enough pages to compare."""
    top_tree = max_by("tree", struct("count", xxhash64("tree"))).alias("template")
    unmatched_dfs = [settle(pages.groupBy("host", "tree").count())]
    template_dfs = []
    while (
        not template_dfs
        or len(template_dfs) < rules.max_templates
        and not unmatched_dfs[-1].isEmpty()
    ):
        hosts_df = (
            unmatched_dfs[-1]
            .groupBy("host")
            .agg(top_tree, F.sum("count").alias("n_left"))
        )
        template_lookup = Lookup(hosts_df.filter(col("n_left") >= rules.min_pages))
        candidates_df = template_lookup.attach_to(
            unmatched_dfs[-1], ["host"], ["tree"]
        ).drop("n_left")
        unmatched_dfs.append(
            settle(
                map_rows(
                    candidates_df,
                    _filter_unmatched_trees,
                    "host string, tree string, count bigint",
                )
            )
        )
        template_dfs.append(template_lookup.rows)
    templates_expr = "sort_array(collect_list(struct(n_left, template)), false).template AS templates"
    by_host = union_all(template_dfs).groupBy("host")
    templates_df = settle(
        by_host.agg(F.max("n_left").alias("n_pages"), expr(templates_expr))
    )
    delete_materialized(*unmatched_dfs, *template_dfs)
    return Lookup(templates_df, is_stored=True)


def _extract_slot_texts(pages: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each page's (slot, digest, text share) entries, plus a null digest per filled slot."""
    get_layout = lru_cache(_LAYOUT_CACHE_SIZE)(_PageLayout)
    for host, n_pages, templates, tree, leaves, digests, lengths in pages:
        layout, total_length, shares = get_layout(tree, *templates), sum(lengths), {}
        for leaf, digest, length in zip(leaves, digests, lengths):
            shares[layout.slots[leaf], None] = 0.0
            shares[layout.slots[leaf], digest] = (
                length / total_length * (leaf in layout.partners)
            )
        yield host, n_pages, [
            (*slot_digest, share) for slot_digest, share in shares.items()
        ]


def _build_wrappers(parsed_df: DataFrame, rules: WrapperRules) -> DataFrame:
    block_cols = ["tree", "leaves", "digests", "lengths"]
    non_empty_df = parsed_df.filter("size(leaves) > 0").select("host", *block_cols)
    hashed_df = non_empty_df.withColumn("content", xxhash64("digests"))
    deduplicated_df = settle(
        first_seen(hashed_df, ["host", "content"], struct("tree", "leaves"))
    )
    template_lookup = _induce_templates(deduplicated_df, rules)
    joined_df = template_lookup.attach_to(deduplicated_df, ["host"], ["content"])
    slot_text_type = "struct<slot bigint, digest bigint, share float>"
    schema = f"host string, n_pages bigint, fillings array<{slot_text_type}>"
    is_frequent = col("n") >= greatest(
        lit(rules.min_pages), col("n_pages") * rules.of_host
    )
    frequent_text = when(
        is_frequent & isnotnull("digest"), struct("digest", "n", "share")
    )
    slots_df = (
        map_rows(
            joined_df.select("host", "n_pages", "templates", *block_cols),
            _extract_slot_texts,
            schema,
        )
        .selectExpr("host", "n_pages", "inline(fillings)")
        .groupBy("host", "n_pages", "slot", "digest")
        .agg(F.count("*").alias("n"), F.max("share").alias("share"))
        .groupBy("host", "slot")
        .agg(
            expr("max(n) filled"),
            expr("sum(share) share"),
            collect_list(frequent_text).alias("c"),
        )
        .withColumn(
            "constant", expr(f"filter(c, text -> text.n >= {rules.of_slot} * filled)")
        )
        .withColumn(
            "weight", expr("aggregate(constant.share, share, (rest, x) -> rest - x)")
        )
    )
    host_stats_df = slots_df.groupBy("host").agg(
        expr(
            "flatten(collect_list(transform(constant, x -> struct(slot, x.digest)))) constants"
        ),
        expr(
            "collect_list(IF(weight > 1e-6, struct(slot, round(weight, 6)), NULL)) AS weights"
        ),
    )
    wrappers = settle(template_lookup.rows.join(host_stats_df, "host"))
    delete_materialized(deduplicated_df, template_lookup.rows)
    return wrappers


def induce_wrappers(pages: DataFrame, rules: WrapperRules = DEFAULT_RULES) -> DataFrame:
    """Induce one wrapper per ``host`` with enough distinct pages, for :func:`extract_main_text`.

    Each row has the page count ``n_pages``, the ``templates``, the digests of the ``constants`` by
    slot, and the ``weights`` of the slots with variable text. Pages are deduplicated by text.
    """
    parsed_df = _parse_pages(pages)
    wrappers = _build_wrappers(parsed_df, rules)
    delete_materialized(parsed_df)
    return wrappers


def _select_main_blocks(
    layout: _PageLayout, constants: set, weights: dict, blocks: list[tuple]
) -> list[str]:
    """Return the texts of a page's article, given its (leaf, digest, text) blocks."""
    constant_mask = [
        (layout.slots[leaf], digest) in constants for leaf, digest, _ in blocks
    ]
    # If even an article's headline is constant, the pages are versions of the same article.
    versioned_articles = {
        layout.articles[leaf]
        for (leaf, *_), is_constant in zip(blocks, constant_mask)
        if is_constant and layout.tree.labels[leaf] == _HEADLINE
    } - {None}
    variable_blocks = [
        (leaf, text)
        for (leaf, _, text), is_constant in zip(blocks, constant_mask)
        if not is_constant or layout.articles[leaf] in versioned_articles
    ]
    leaf_scores = [0.0] * len(layout.tree)
    n_characters = sum(len(text) for _, text in variable_blocks)
    for leaf, text in variable_blocks:
        leaf_scores[leaf] += len(text) / n_characters
    if not versioned_articles:
        for leaf, share in layout.expected_shares(weights).items():
            leaf_scores[leaf] += _HOST_VOTE_WEIGHT * share
    article = layout.article(leaf_scores)
    if not any(leaf in article for leaf, _ in variable_blocks):
        return []
    headlines = [
        leaf for leaf, _ in variable_blocks if layout.tree.labels[leaf] == _HEADLINE
    ]
    headline = max((leaf for leaf in headlines if leaf < article.stop), default=None)
    return [
        text for leaf, text in variable_blocks if leaf in article or leaf == headline
    ]


def _extract_articles(pages: Iterable[tuple]) -> Iterator[tuple]:
    get_layout = lru_cache(_LAYOUT_CACHE_SIZE)(_PageLayout)
    for page_id, url, templates, constants, weights, tree, *block_arrays in pages:
        constants = {tuple(constant.values()) for constant in constants or ()}
        weights = dict(weight.values() for weight in weights or ())
        layout = get_layout(tree, *templates or ())
        yield page_id, url, "\n\n".join(
            _select_main_blocks(layout, constants, weights, [*zip(*block_arrays)])
        )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    rules: WrapperRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each row's full ``html``.

    The text is the article and its headline, without markup, menus, comments or other boilerplate.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. Wrappers are induced from ``pages`` unless provided.

    Null, empty and textless pages yield an empty string. A page with no host or no matching
    template is scored on its own tree, and ties go to the first candidate. Duplicate rows and rows
    with null ids each get a result. Pages are never truncated by length or depth. Other columns
    are ignored, and empty input returns no rows.
    """
    parsed_df = _parse_pages(pages)
    wrapper_lookup = (
        Lookup(_build_wrappers(parsed_df, rules), is_stored=True)
        if wrappers is None
        else Lookup(wrappers)
    )
    joined_df = wrapper_lookup.attach_to(
        parsed_df, ["host"], ["page_id", "digests"], "left"
    ).select(
        "page_id",
        "url",
        "templates",
        "constants",
        "weights",
        "tree",
        "leaves",
        "digests",
        "texts",
    )
    extracted_df = map_rows(
        joined_df, _extract_articles, f"{_PAGE_SCHEMA}, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
