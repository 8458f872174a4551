"""URL filtering with allowlist/blocklist rules, then association rules mined from labelled URLs.

Each URL is a basket of tokens such as ``host:casino`` or ``path:tag``. FP-growth finds itemsets
that are frequent among blocked or among allowed URLs, and those with enough support and confidence
become rules (Liu, Hsu and Ma, 1998). An inverted index keys each rule by its rarest token, so a
URL is only checked against candidate rules. Applying rules uses built-in expressions and no shuffle.

FP-growth has no length limit and would enumerate every subset of a long basket, so itemsets that
occur in long baskets are counted level-wise with Apriori instead (Agrawal and Srikant, 1994).
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from starloom.llm.expressions import (
    let,
    json_literal,
    literal_map,
    map_get,
    with_struct_fields,
)
from starloom.sources.scratch import ScratchScope, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3

# Maps an itemset (sorted token ids) to the number of blocked and allowed examples containing it.
_ItemsetCounts = dict[tuple[int, ...], tuple[int, int]]


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class MinedRule:
    """An association rule for URLs that contain all of ``tokens``, which are ordered rarest first.

    ``support`` is the number of examples with these tokens and this verdict. ``confidence`` is
    ``support`` divided by the number of all examples with these tokens.
    """

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float


def _extract_url_part(group_index: int) -> Column:
    part = regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group_index)
    return (
        translate(part, ascii_uppercase, ascii_lowercase)
        if group_index == _HOST
        else part
    )


def tokenize_url() -> Column:
    """Return the distinct words in the host, path and query of ``url``, prefixed by part name."""

    def tokenize_part(name: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    parts = {"host": _HOST, "path": _PATH, "query": _QUERY}
    return array_distinct(concat(*(tokenize_part(*part) for part in parts.items())))


def _find_contained_sets(token_sets: Sequence[Sequence[str]], tokens: Column) -> Column:
    """Return the indices of the sets contained in ``tokens``, using an index on first tokens."""
    index = defaultdict(list)
    for set_id, (first, *rest) in enumerate(token_sets):
        index[first].append({"number": set_id, "others": rest})
    postings = literal_map(index, "array<struct<number: int, others: array<string>>>")

    def find_subsets(basket: Column) -> Column:
        candidates = array_compact(
            transform(basket, lambda token: map_get(postings, token))
        )
        matches = F.filter(
            flatten(candidates),
            lambda entry: size(array_except(entry["others"], basket)) == 0,
        )
        return matches["number"]

    return let(tokens, find_subsets)


def _count_by_verdict(examples: DataFrame, key: str) -> DataFrame:
    return examples.groupBy(key).agg(
        count_if("blocked").alias(BLOCK), count_if(~col("blocked")).alias(ALLOW)
    )


def _find_frequent_tokens(baskets: DataFrame, min_count: int) -> list[str]:
    """Return tokens found in at least ``min_count`` baskets of either verdict, rarest first."""
    counts = _count_by_verdict(
        baskets.select("blocked", explode("tokens").alias("token")), "token"
    )
    frequent_rows = counts.filter(greatest(BLOCK, ALLOW) >= min_count).collect()
    return [
        row.token
        for row in sorted(frequent_rows, key=lambda r: (r[BLOCK] + r[ALLOW], r.token))
    ]


def _run_fp_growth(
    baskets: DataFrame, min_count: int, max_length: int
) -> set[tuple[int, ...]]:
    """Use FP-growth to find itemsets in at least ``min_count`` baskets of either verdict."""
    # Encode the verdict as a negative item so that it sorts first.
    verdict = when(col("blocked"), -1).otherwise(-2)
    transactions = baskets.select(array_append("items", verdict).alias("items"))
    if (n_transactions := transactions.count()) < max(min_count, 1):
        return set()
    model = FPGrowth(minSupport=(min_count - 0.5) / n_transactions).fit(transactions)
    verdict_itemsets = model.freqItemsets.select(
        sort_array("items").alias("items")
    ).filter((col("items")[0] < 0) & size("items").between(2, max_length + 1))
    return {tuple(items[1:]) for (items,) in verdict_itemsets.collect()}


def _count_itemsets_by_level(
    baskets: DataFrame, is_target: Column, min_count: int, max_length: int
) -> _ItemsetCounts:
    """Count, across all baskets, the frequent itemsets that occur in an ``is_target`` basket.

    Only itemsets that cannot improve on a shorter rule are pruned: those that cover the same
    examples as one of their subsets, and supersets of either such an itemset or one whose examples
    all have the same verdict.
    """
    spark = baskets.sparkSession
    basket_counts = _count_by_verdict(baskets, "items").repartition(
        spark.sparkContext.defaultParallelism
    )
    candidates_df = materialize(basket_counts).withColumns(
        {"wanted": is_target, "chosen": array().cast("array<int>"), "passed": lit(0)}
    )
    remaining_items = F.slice("items", col("passed") + 1, size("items"))
    extend_cols = {
        "chosen": array_append("chosen", col("col")),
        "passed": expr("passed + pos + 1"),
    }
    counts, frontier = {}, [()]
    for length in range(1, max_length + 1):
        frontier_df = spark.createDataFrame(
            [(list(itemset),) for itemset in frontier], "part array<int>"
        )
        candidates_df = candidates_df.join(
            broadcast(frontier_df.toDF("chosen")), "chosen", "semi"
        )
        candidates_df = (
            candidates_df.select("*", posexplode(remaining_items))
            .withColumns(extend_cols)
            .drop("pos", "col")
        )
        for position in range(length - 1):
            subset = array_remove("chosen", col("chosen")[position])
            candidates_df = candidates_df.join(
                broadcast(frontier_df), subset == col("part"), "semi"
            )
        frequent_df = (
            candidates_df.groupBy("chosen")
            .agg(
                F.sum(BLOCK).alias(BLOCK),
                F.sum(ALLOW).alias(ALLOW),
                F.max("wanted").alias("any"),
            )
            .filter(col("any") & (greatest(BLOCK, ALLOW) >= min_count))
        )
        level_counts = {
            tuple(items): (n_blocked, n_allowed)
            for items, n_blocked, n_allowed, _ in frequent_df.collect()
            if (n_blocked, n_allowed)
            not in map(counts.get, combinations(items, length - 1))
        }
        counts |= level_counts
        if not (
            frontier := [
                items
                for items, verdict_counts in level_counts.items()
                if all(verdict_counts)
            ]
        ):
            break
    return counts


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_length: int, basket_size: int
) -> list[tuple[tuple[str, ...], int, int]]:
    """Return candidate rules as (tokens ordered rarest first, blocked count, allowed count)."""
    tokens = _find_frequent_tokens(baskets, min_count)
    if not tokens:
        return []

    def decode_items(items: Sequence[int]) -> tuple[str, ...]:
        return tuple(tokens[item] for item in items)

    token_to_id = literal_map(
        {token: token_id for token_id, token in enumerate(tokens)}, "int"
    )
    token_ids = array_compact(
        transform("tokens", lambda token: map_get(token_to_id, token))
    )
    encoded_df = materialize(
        baskets.select("blocked", sort_array(token_ids).alias("items"))
    )
    # A frequent itemset either occurs in a long basket or is frequent among the short ones.
    is_long, counts = size("items") > basket_size, {}
    if not encoded_df.filter(is_long).isEmpty():
        counts = _count_itemsets_by_level(encoded_df, is_long, min_count, max_length)
    fp_itemsets = _run_fp_growth(encoded_df.filter(~is_long), min_count, max_length)
    if uncounted := sorted(fp_itemsets - counts.keys()):
        matched_ids = explode(
            _find_contained_sets(list(map(decode_items, uncounted)), col("tokens"))
        )
        count_rows = _count_by_verdict(
            baskets.select("blocked", matched_ids), "col"
        ).collect()
        counts |= {
            uncounted[set_id]: (n_blocked, n_allowed)
            for set_id, n_blocked, n_allowed in count_rows
        }
    return [
        (decode_items(items), *verdict_counts)
        for items, verdict_counts in counts.items()
    ]


def _prune_redundant_rules(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """Drop rules with no higher confidence than a same-verdict rule on a subset of their tokens."""
    confidence = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def improves_on_subsets(rule: MinedRule) -> bool:
        subsets = (
            s for n in range(1, len(rule.tokens)) for s in combinations(rule.tokens, n)
        )
        return all(
            confidence.get((subset, rule.verdict), 0) < rule.confidence
            for subset in subsets
        )

    return list(filter(improves_on_subsets, rules))


def mine_rules(
    examples: DataFrame,
    *,
    min_support: float = 0.002,
    min_examples: int = 10,
    min_confidence: float = 0.8,
    max_length: int = 3,
    basket_size: int = 8,
) -> list[MinedRule]:
    """Mine rules from all rows with a ``url`` and a non-null boolean ``blocked``, best rule first.

    Rules are sorted by descending confidence and support, then by length and lexicographically.
    Duplicate rows are each counted, and empty input yields no rules.

    Args:
        examples: The labelled URLs.
        min_support: Minimum fraction of all examples that must support a rule.
        min_examples: Minimum number of examples that must support a rule.
        min_confidence: Minimum confidence of a rule.
        max_length: Maximum number of tokens in a rule.
        basket_size: URLs with at most this many frequent tokens are mined with FP-growth, and
            longer ones are counted level-wise. Affects performance only, not the resulting rules.
    """
    labelled_df = examples.filter(col("blocked").isNotNull())
    with ScratchScope(examples.sparkSession):
        baskets = materialize(
            labelled_df.select("blocked", tokenize_url().alias("tokens"))
        )
        min_count = max(ceil(min_support * baskets.count()), min_examples)
        counts = _find_frequent_itemsets(baskets, min_count, max_length, basket_size)
    rules = [
        MinedRule(tokens, verdict, support, support / (n_blocked + n_allowed))
        for tokens, n_blocked, n_allowed in counts
        for verdict, support in ((BLOCK, n_blocked), (ALLOW, n_allowed))
        if support >= min_count and support / (n_blocked + n_allowed) >= min_confidence
    ]
    return sorted(
        _prune_redundant_rules(rules),
        key=lambda rule: (
            -rule.confidence,
            -rule.support,
            len(rule.tokens),
            rule.tokens,
        ),
    )


def _match_longest_rule(rules: Sequence[ListedRule]) -> Column:
    """Return ``rule`` and ``verdict`` of the longest listed rule matching ``host`` and ``path``."""
    rules_by_host = defaultdict(list)
    for rule in rules:
        name = rule.host.lower() + rule.path
        entry = {
            "length": len(name),
            "verdict": rule.verdict,
            "rule": name,
            "path": rule.path,
        }
        rules_by_host[rule.host.lower()].append(entry)
    entries_type = "array<struct<length int, verdict string, rule string, path string>>"
    index = literal_map(rules_by_host, entries_type)
    max_host_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_host_labels + 1))
    )
    candidates = flatten(
        array_compact(transform(domains, lambda host: map_get(index, host)))
    )
    return array_max(
        F.filter(candidates, lambda rule: col("path").startswith(rule["path"]))
    )


def apply_url_rules(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    The longest matching listed rule is reported as ``rule`` and sets the verdict; block wins ties.
    Otherwise the first matching mined rule applies, and the default is to allow. A null URL, or one
    without ``://``, has an empty host and path. Each row is evaluated independently.
    """
    mined_records = [
        {
            "rule": " & ".join(rule.tokens),
            "verdict": rule.verdict,
            "confidence": rule.confidence,
        }
        for rule in mined_rules
    ]
    mined_lookup = json_literal(
        mined_records, "array<struct<rule string, verdict string, confidence double>>"
    )
    first_mined_match = get(
        mined_lookup,
        array_min(
            _find_contained_sets([r.tokens for r in mined_rules], tokenize_url())
        ),
    )

    def resolve_verdict(matches: Column) -> Column:
        listed_match = matches["listed"]
        mined_match = matches["mined"]
        return struct(
            listed_match["rule"].alias("rule"),
            coalesce(listed_match["verdict"], mined_match["verdict"], lit(ALLOW)).alias(
                "verdict"
            ),
            mined_match["rule"].alias("mined_rule"),
            mined_match["confidence"].alias("confidence"),
        )

    rule_matches = struct(
        _match_longest_rule(listed_rules).alias("listed"),
        first_mined_match.alias("mined"),
    )
    parsed_df = with_struct_fields(
        pages,
        struct(
            _extract_url_part(_HOST).alias("host"),
            _extract_url_part(_PATH).alias("path"),
        ),
    )
    return with_struct_fields(parsed_df, let(rule_matches, resolve_verdict))
