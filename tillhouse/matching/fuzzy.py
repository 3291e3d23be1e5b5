"""Fuzzy matching of accounts that likely belong to one person despite differing names or addresses.

Accounts with the same name and postal code are first merged into a *profile*. Blocking then pairs
profiles with phonetically similar names that share a postal code or a product they are unlikely to
share by chance. Profiles with similar names and similar purchase habits are also paired, however
common the name and products. Neither a name nor an address alone is enough for a match.

There are no labelled pairs, so the model learns from decoys (synthetic negatives). The search is
repeated on copies of the data with shuffled family names, or with shuffled given names, which
preserves households. Any pair found there is a chance match. The more real pairs outnumber decoys
for an evidence pattern, the higher its match probability; sparse patterns rely more on a prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    exp,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    levenshtein,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullif,
    row_number,
    size,
    soundex,
    split,
    struct,
    substring,
    translate,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.functions.columns import explode_records
from tillhouse.functions.text import tokenize_words, strip_accents
from tillhouse.matching.exact import add_component_aggregates
from tillhouse.operators.components import shared_key_edges
from tillhouse.operators.joins import join_many, lookup_join
from tillhouse.operators.ordering import first_per_key, with_running_aggregates
from tillhouse.sources.scratch import materialize

EVIDENCE = ("name_similarity", "place_overlap", "habit_overlap")
REAL = "real"
# Weight of the prior, as a pseudo-count of pairs per evidence pattern.
PRIOR_WEIGHT = 20
# Minimum Jaccard similarity and number of shared products for two profiles' purchase habits to match.
HABIT_OVERLAP = 0.25
HABIT_PRODUCTS = 3

_PAIR = ["world", "profile_a", "profile_b"]
_TRAIT = ["is_place", "trait"]


def match_accounts(lines: DataFrame, min_probability: float = 0.8) -> DataFrame:
    """Return each account with its `profile`, `person_id`, the person's `accounts` count and the profile's best match."""
    postal_code = nullif(ltrim(trim("postal_code"), lit("0")), lit(""))
    # Strip apostrophes before tokenizing, or names like d'Arcy and d'Este would share the family name token "d".
    name = array_join(
        tokenize_words(strip_accents(translate("customer_name", "'’", ""))), " "
    )
    purchases = lines.filter(isnotnull("customer_id")).select(
        "customer_id", "customer_name", "postal_code", "product_id"
    )
    purchases = materialize(
        purchases.distinct().select(
            "customer_id", name.alias("name"), postal_code.alias("place"), "product_id"
        )
    )

    addresses = materialize(
        purchases.filter("name != '' and place is not null")
        .drop("product_id")
        .distinct()
    )
    exact_edges = shared_key_edges(addresses, "customer_id", ["name", "place"])
    accounts = purchases.select("customer_id").distinct()
    accounts = materialize(
        add_component_aggregates(
            accounts, "customer_id", exact_edges, profile=F.min("customer_id")
        )
    )

    pairs = score_pairs(
        materialize(lookup_join(purchases, accounts, "customer_id").drop("customer_id"))
    )
    matches = materialize(pairs.filter(col("match_probability") >= min_probability))
    both_directions = explode_records(
        {"profile": col(f"profile_{src}"), "best_match": col(f"profile_{dst}")}
        for src, dst in ("ab", "ba")
    )
    best_matches = first_per_key(
        matches.select(both_directions, "match_probability", *EVIDENCE),
        ["profile"],
        [desc("match_probability"), desc("place_overlap"), col("best_match")],
    )
    edges = accounts.union(matches.select("profile_a", "profile_b"))
    people = add_component_aggregates(
        accounts,
        "customer_id",
        edges,
        person_id=F.min("customer_id"),
        accounts=count("*"),
    )
    return lookup_join(
        people, materialize(best_matches), "profile", "left", traffic=accounts
    )


def score_pairs(purchases: DataFrame) -> DataFrame:
    """Return candidate pairs (`profile_a` < `profile_b`) with their evidence and `match_probability`.

    `purchases` must have the columns `profile`, `name` (normalized), `place` and `product_id`.
    """
    features = _encode_features(purchases)
    profile_features = features.filter("is_first").select("profile", *_TRAIT)
    pairs = materialize(
        _find_candidate_pairs(
            features.filter("name != ''"), materialize(_rarest_products(features))
        )
    )
    similarity = when(_has_same_habits(), col("name_similarity")).otherwise(
        col("telling_similarity")
    )
    comparisons = _with_overlaps(pairs, profile_features).withColumn(
        "name_similarity", similarity
    )
    comparisons = comparisons.filter(isnotnull("name_similarity"))
    comparisons = materialize(comparisons.withColumn("kind", _evidence_weights()))

    num_real = count_if(col("world") == REAL)
    num_decoys = count_if(col("world") != REAL)
    prior = 1 / (1 + exp(-(col("kind.name") + col("kind.place") + col("kind.habits"))))
    # Estimate each pattern's chance matches among real pairs as the mean count over the two decoy datasets.
    probability = (
        greatest(num_real - num_decoys / 2, lit(0)) + PRIOR_WEIGHT * prior
    ) / (num_real + PRIOR_WEIGHT)
    # Safe to broadcast: at most one row for each of the 24 evidence patterns.
    pattern_probabilities = broadcast(
        comparisons.groupBy("kind").agg(probability.alias("match_probability"))
    )
    scored = comparisons.filter(col("world") == REAL).join(
        pattern_probabilities, "kind"
    )
    return scored.select("profile_a", "profile_b", *EVIDENCE, "match_probability")


def _encode_features(purchases: DataFrame) -> DataFrame:
    """Encode the postal codes and products of each `profile` and `name` as `trait` ids, and materialize the result.

    `is_first` flags one row per profile and feature. `holders` counts the profiles with the feature, and
    `sharers` counts those that have it under a non-empty name, minus one.
    """
    places = purchases.selectExpr(
        "profile", "name", "true as is_place", "place as trait"
    ).distinct()
    products = purchases.selectExpr(
        "profile", "name", "false as is_place", "product_id as trait"
    )
    # Empty and null names sort last, so the first row has a name if any row does.
    window = Window.partitionBy("profile", *_TRAIT).orderBy(desc("name"))
    flags = {
        "is_first": row_number().over(window) == 1,
        "repeats": lag("name").over(window).eqNullSafe(col("name")),
    }
    flagged = places.union(products).filter(isnotnull("trait")).withColumns(flags)
    features = materialize(flagged.filter("is_first or not repeats").drop("repeats"))

    count_exprs = count("*").alias("holders"), (count_if(col("name") != "") - 1).alias(
        "sharers"
    )
    feature_counts = features.filter("is_first").groupBy(*_TRAIT).agg(*count_exprs)
    feature_ids = materialize(
        feature_counts.withColumn("number", monotonically_increasing_id())
    )
    return materialize(
        lookup_join(features, feature_ids, _TRAIT)
        .drop("trait")
        .withColumnRenamed("number", "trait")
    )


def _has_same_habits() -> Column:
    return (col("habit_overlap") >= HABIT_OVERLAP) & (
        col("shared_products") >= HABIT_PRODUCTS
    )


def _evidence_weights() -> Column:
    """Return a struct with each evidence type's contribution to the prior log odds of a match."""
    name_sim = col("name_similarity")
    habit_overlap = col("habit_overlap")
    return struct(
        when(name_sim == 1, 1.0)
        .when(name_sim >= 0.75, 0.0)
        .when(name_sim >= 0.6, -3.0)
        .otherwise(-7.0)
        .alias("name"),
        when(col("place_overlap") > 0, 2.5).otherwise(-3.5).alias("place"),
        when(_has_same_habits(), 3.0)
        .when(habit_overlap > 0, 0.5)
        .otherwise(0.0)
        .alias("habits"),
    )


def _real_and_decoy_names(names: DataFrame) -> DataFrame:
    """Explode names into one row per dataset (`world`) and `family` token, with `given` name and phonetic key `sound`."""
    words = split("name", " ")
    name_parts = names.select(
        "*", words[0].alias("first"), F.slice(words, 2, size(words)).alias("rest")
    )
    order_by = [xxhash64("profile", "name"), col("profile"), col("name")]
    shuffled = with_running_aggregates(
        name_parts,
        [],
        order_by,
        previous={"other_first": "first", "other_rest": "rest"},
    )
    variants = {
        REAL: ("first", "rest"),
        "other family": ("first", "other_rest"),
        "relative": ("other_first", "rest"),
    }
    exploded_variants = explode_records(
        {"world": lit(label), "given": col(given), "words": col(rest)}
        for label, (given, rest) in variants.items()
    )
    return (
        shuffled.select("profile", "name", exploded_variants)
        .dropna()
        .withColumn("family", explode_outer("words"))
        .withColumn(
            "is_last", col("family").eqNullSafe(try_element_at("words", lit(-1)))
        )
        .fillna("", ["family"])
        .withColumn(
            "sound", xxhash64("world", _phonetic_key("given"), _phonetic_key("family"))
        )
        .drop("words")
    )


def _phonetic_key(word_col: str) -> Column:
    """Return the Soundex code without its last digit, to tolerate added or dropped suffixes."""
    return substring(soundex(word_col), 1, 3)


def _rarest_products(features: DataFrame) -> DataFrame:
    """Select enough of each profile's rarest products that any two profiles with matching habits share one.

    This is the prefix filter of Xiao et al. (WWW 2008). `products` is the profile's product count.
    With products ordered rarest first, `remaining` counts the current one and those after it.
    """
    window = Window.partitionBy("profile")
    remaining = row_number().over(window.orderBy(desc("holders"), "trait"))
    profile_products = features.filter("is_first and not is_place").select(
        "profile", "trait", "holders"
    )
    ranked = profile_products.withColumns(
        {"remaining": remaining, "products": count("*").over(window)}
    )
    in_prefix = col("remaining") >= greatest(
        lit(HABIT_PRODUCTS), HABIT_OVERLAP * col("products")
    )
    return ranked.filter(in_prefix & (col("holders") > 1)).drop("holders")


def _build_blocks(features: DataFrame, rare_products: DataFrame) -> DataFrame:
    """Block names by phonetic key plus a discriminative feature or rare product, dropping singleton blocks.

    Nearly all blocks are singletons, so blocks are built from name ids and the name columns are
    joined back only for blocks with multiple members.
    """
    profile_names = materialize(features.select("profile", "name").distinct())
    names = materialize(
        _real_and_decoy_names(profile_names).withColumn(
            "bearer", monotonically_increasing_id()
        )
    )
    shared_keys = (
        names.groupBy("sound")
        .agg((countDistinct("profile") - 1).alias("namesakes"))
        .filter("namesakes > 0")
    )
    candidates = materialize(
        lookup_join(
            names.select("profile", "name", "sound", "bearer"),
            materialize(shared_keys),
            "sound",
        )
    )

    shared_features = features.filter("sharers > 0").select(
        "profile", "name", *_TRAIT, "sharers"
    )
    # A product alone is not discriminative if another profile with a similar name is expected to have it by chance.
    is_discriminative = col("is_place") | (
        col("namesakes") * col("sharers") < profile_names.count()
    )
    by_feature = lookup_join(shared_features, candidates, ["profile", "name"]).filter(
        is_discriminative
    )
    by_feature = by_feature.select(xxhash64("sound", *_TRAIT).alias("block"), "bearer")
    by_habits = lookup_join(
        rare_products, candidates.select("profile", "sound", "bearer"), "profile"
    )
    by_habits = by_habits.select(
        xxhash64("sound", "trait").alias("block"), "bearer", "remaining", "products"
    )

    entries = by_feature.unionByName(by_habits, allowMissingColumns=True)
    with_sizes = entries.withColumn(
        "size", count("*").over(Window.partitionBy("block"))
    )
    non_singletons = materialize(with_sizes.filter("size > 1").drop("size"))
    name_cols = ["world", "profile", "given", "family", "is_last"]
    members = lookup_join(non_singletons, names.select("bearer", *name_cols), "bearer")
    return materialize(
        members.select("block", *name_cols, "remaining", "products").distinct()
    )


def _find_candidate_pairs(features: DataFrame, rare_products: DataFrame) -> DataFrame:
    """Find profile pairs that share a phonetic key and either share a discriminative feature or may have matching habits.

    `name_similarity` is the maximum over all name pairs that share a block. `telling_similarity` is the
    maximum over those blocked on a discriminative feature, or null if there are none.
    """
    members = _build_blocks(features, rare_products)

    def with_suffix(suffix: str) -> DataFrame:
        return members.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in members.columns[2:]}
        )

    def edit_similarity(name_part: str) -> Column:
        max_length = greatest(
            length(f"{name_part}_a"), length(f"{name_part}_b"), lit(1)
        )
        return 1 - levenshtein(f"{name_part}_a", f"{name_part}_b") / max_length

    pairs = join_many(with_suffix("a"), with_suffix("b").drop("world"), "block").filter(
        "profile_a < profile_b"
    )
    # Exclude pairs that match only on a middle name.
    pairs = pairs.filter("is_last_a or is_last_b")
    # Positional filter: the smaller `remaining` count at the rarest shared product bounds the product overlap.
    is_feature_block = isnull("remaining_a")
    max_shared = least("remaining_a", "remaining_b")
    pairs = pairs.filter(
        is_feature_block
        | (
            max_shared
            >= HABIT_OVERLAP * (col("products_a") + col("products_b") - max_shared)
        )
    )
    name_sim = least(edit_similarity("given"), edit_similarity("family"))
    return pairs.groupBy(*_PAIR).agg(
        F.max(name_sim).alias("name_similarity"),
        F.max(when(is_feature_block, name_sim)).alias("telling_similarity"),
    )


def _with_overlaps(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Add each pair's exact Jaccard similarity of postal codes and of products, probing from the smaller profile."""
    num_places = count_if("is_place")
    num_products = count_if(~col("is_place"))
    sizes = materialize(
        features.groupBy("profile").agg(
            num_places.alias("places"), num_products.alias("products")
        )
    )
    with_sizes = pairs
    for side in "ab":
        side_sizes = sizes.toDF(*(f"{name}_{side}" for name in sizes.columns))
        with_sizes = lookup_join(
            with_sizes, side_sizes, f"profile_{side}", traffic=pairs
        )
    with_sizes = materialize(with_sizes)

    a_is_smaller = "places_a + products_a <= places_b + products_b"
    probes = with_sizes.selectExpr(
        *_PAIR,
        f"if({a_is_smaller}, profile_a, profile_b) as profile",
        f"if({a_is_smaller}, profile_b, profile_a) as other",
    )
    shared_counts = (
        join_many(probes, features, "profile")
        .join(
            features.withColumnRenamed("profile", "other"), ["other", *_TRAIT], "semi"
        )
        .groupBy(*_PAIR)
        .agg(num_places.alias("shared_places"), num_products.alias("shared_products"))
    )

    def jaccard(name: str) -> Column:
        return expr(
            f"zeroifnull(try_divide(shared_{name}, {name}_a + {name}_b - shared_{name}))"
        )

    overlaps = {
        "place_overlap": jaccard("places"),
        "habit_overlap": jaccard("products"),
    }
    return with_sizes.join(shared_counts, _PAIR).withColumns(overlaps)
