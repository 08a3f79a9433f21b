"""Entity resolution for registry entries, using fuzzy matching on names and locations.

Entries are deduplicated into *profiles*. Blocking keys generate candidate pairs, and each pair is then
scored on all fields: agreement raises the score, a conflict lowers it, and a missing field is neutral.
Each profile is linked to its best match, unless its top two matches conflict with each other.
"""

import itertools
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.text import blank_to_null
from radiolog.operators.registry.history import get_current_users
from radiolog.operators.registry.identity import callsign_key, compute_group_sizes
from radiolog.plans.components import connected_components_by_key
from radiolog.plans.joins import salted_join
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.session import get_shuffle_partitions

# The score each field adds when it agrees, and the total score required for a match.
FIELD_WEIGHTS = {"name": 45, "surname": 45, "city": 30, "state": 6, "country": 4}
MATCH_THRESHOLD = 100
CONFLICT_SCORE = -200
INITIAL_MATCH_SCORE = 15
FIRST_NAME_MATCH_SCORE = 35
# A word that co-occurs with this many distinct names is a common name, not a typo of another common name.
COMMON_WORD_MIN_COUNT = 3
# Blocks with more profiles than this are split by location, then into tiles of about this many per side.
PROFILES_PER_TILE = 64

_LATIN_LETTERS = [chr(code) for code in range(0xC0, 0x250)]
_UNACCENTED_LETTERS = [
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
]


def find_person_matches(history: DataFrame) -> DataFrame:
    """Return the current entries of radio ids that likely belong to one person with multiple callsigns.

    Any version of an id can match. Case, accents and punctuation are ignored. Typos, initials, middle
    names, swapped names and abbreviated states are tolerated at a reduced score.
    `person_id` is the smallest radio id in the group. `similarity`, from 0 to 1, compares each entry
    with that id's entry to help identify matches that need manual review.
    """
    people = connected_components_by_key(
        checkpoint_eagerly(_build_node_keys(history))
    ).toDF("radio_id", "person_id")
    users = get_current_users(history).drop("remarks", "updated_ts")
    sorted_names = F.sort_array(
        F.array(_normalize_text("name"), _normalize_text("surname"))
    )
    summary = F.concat_ws(" ", sorted_names, _normalize_text("city")).alias("summary")
    members = checkpoint_eagerly(
        people.join(users, "radio_id").select("*", callsign_key(), summary)
    )
    representatives = members.where(F.col("radio_id") == F.col("person_id")).select(
        "person_id", F.col("summary").alias("first_summary")
    )
    groups = (
        compute_group_sizes(members, "person_id")
        .where(F.col("n_callsigns") > 1)
        .join(representatives, "person_id")
    )
    max_length = F.greatest(F.length("summary"), F.length("first_summary"), F.lit(1))
    similarity = 1 - F.levenshtein("summary", "first_summary") / max_length
    return salted_join(members, groups, "person_id", spread_by="radio_id").select(
        "person_id",
        *users.columns,
        "n_radios",
        "n_callsigns",
        similarity.alias("similarity"),
    )


def append_signups(history: DataFrame, signups: DataFrame) -> DataFrame:
    """Append each newly issued id to the history as a version without a timestamp."""
    return history.unionByName(signups, allowMissingColumns=True)


def _build_node_keys(history: DataFrame) -> DataFrame:
    """Build (node, key) rows linking each radio id to its own profiles and their best matches."""
    first_name = _normalize_text(F.substring_index(F.trim("name"), " ", 1)).alias(
        "first_name"
    )
    fields = F.struct(
        *(_normalize_text(name).alias(name) for name in FIELD_WEIGHTS), first_name
    ).alias("fields")
    entries = checkpoint_eagerly(history.select("radio_id", fields).distinct())
    max_score = sum(
        F.nvl2(F.col("fields")[name], F.lit(weight), F.lit(0))
        for name, weight in FIELD_WEIGHTS.items()
    )
    entries = entries.where(max_score >= MATCH_THRESHOLD).withColumn(
        "id", F.sha2(F.to_json("fields"), 224)
    )

    # `standing` counts a profile's radio ids, or is 0 if it is vague enough for different people to share.
    is_vague = (F.length("fields.name") == 1) | F.isnull("fields.city")
    profiles = entries.groupBy("id", "fields").agg(
        F.count_if(~is_vague).alias("standing")
    )
    profiles = _with_common_words(
        checkpoint_eagerly(profiles.select("id", "standing", "fields.*"))
    )
    joined = salted_join(
        entries,
        _select_best_matches(_find_matching_pairs(profiles)),
        "id",
        "radio_id",
        "left",
    )
    return joined.where("is_ambiguous IS NOT TRUE").select(
        F.col("radio_id").alias("node"),
        F.explode(F.array_compact(F.array("id", "target"))).alias("key"),
    )


def _with_common_words(profiles: DataFrame) -> DataFrame:
    for field, other_field in (("name", "surname"), ("surname", "name")):
        is_common = (
            F.count_distinct(F.left(other_field, F.lit(2))) >= COMMON_WORD_MIN_COUNT
        )
        word_flags = profiles.groupBy(field).agg(
            is_common.alias(f"{field}_is_established")
        )
        profiles = checkpoint_eagerly(
            salted_join(profiles, word_flags, field, spread_by="id")
        )
    return profiles


def _find_shared_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return one row per `profile` and shared blocking `key`, with the key's profile count (`n_holders`)."""

    def build_variant_keys(fuzzy_field: str, *exact_cols: Column | str) -> Column:
        return F.transform(
            _deletion_variants(F.col(fuzzy_field)),
            lambda variant: F.xxhash64(variant, *exact_cols),
        )

    sorted_names = F.sort_array(F.array("name", "surname"))
    blocking_keys = F.concat(
        build_variant_keys("name", "surname", "city"),
        build_variant_keys("surname", "name", "city"),
        build_variant_keys("city", sorted_names),
        F.array(
            *(
                F.xxhash64(given_name, "surname", "city")
                for given_name in ("first_name", _initial("name"))
            )
        ),
        F.array(F.xxhash64(sorted_names)),
    )
    profile_keys = checkpoint_eagerly(
        profiles.select("id", F.explode(F.array_distinct(blocking_keys)).alias("key"))
    )
    shared_keys = (
        profile_keys.groupBy("key")
        .agg(F.count("*").alias("n_holders"))
        .where("n_holders > 1")
    )
    profile_structs = profiles.select("id", F.struct("*").alias("profile"))
    return salted_join(profile_keys, shared_keys, "key", spread_by="id").join(
        profile_structs, "id"
    )


def _assign_blocks(keyed_profiles: DataFrame) -> DataFrame:
    """Assign each `profile` to blocks (`pool`), both as a probe (`is_seeking`) and as a candidate.

    A block is a blocking key, or the subset of a hot key with compatible locations. Matching regions share
    an initial. Matching cities are anagrams, or else profiles with the same names share another key.
    """
    profile = F.col("profile")
    is_names_only = F.col("key") == F.xxhash64(
        F.sort_array(F.array(profile["name"], profile["surname"]))
    )
    city_letters = F.array_join(F.sort_array(F.split(profile["city"], "")), "")
    subkeys = [
        _initial(profile["country"]),
        _initial(profile["state"]),
        F.when(is_names_only, city_letters),
    ]
    # A non-null subkey probes for equal values and nulls ("?"). A null subkey probes for any value ("*").
    probe_keys = [
        (F.coalesce(subkey, F.lit("*")), F.nvl2(subkey, F.lit("?"), F.lit("*")))
        for subkey in subkeys
    ]
    candidate_keys = [
        (F.coalesce(subkey, F.lit("?")), F.lit("*")) for subkey in subkeys
    ]

    def build_sub_blocks(options: list[tuple[Column, Column]]) -> Column:
        return F.array_distinct(
            F.array(
                *(F.xxhash64("key", *values) for values in itertools.product(*options))
            )
        )

    blocks = (
        F.when(F.col("n_holders") <= PROFILES_PER_TILE, F.array("key"))
        .when(F.col("is_seeking"), build_sub_blocks(probe_keys))
        .otherwise(build_sub_blocks(candidate_keys))
    )
    both_sides = keyed_profiles.withColumn(
        "is_seeking", F.explode(F.lit([True, False]))
    )
    return both_sides.select(
        "id", "profile", "is_seeking", F.explode(blocks).alias("pool")
    )


def _find_matching_pairs(profiles: DataFrame) -> DataFrame:
    """Return matching pairs (one, other) that share a blocking key, where `other` has no lower `standing`."""
    block_members = checkpoint_eagerly(
        _assign_blocks(_find_shared_blocking_keys(profiles))
    )
    is_probe = F.col("is_seeking")
    tile_keys = ["pool", "row", "column"]
    grid_sizes = block_members.groupBy("pool").agg(
        F.ceil(F.count_if(is_probe) / PROFILES_PER_TILE).alias("n_rows"),
        F.ceil(F.count_if(~is_probe) / PROFILES_PER_TILE).alias("n_columns"),
    )
    block_members = salted_join(
        block_members,
        grid_sizes.where("n_rows > 0 AND n_columns > 0"),
        "pool",
        spread_by="id",
    )

    def assign_tiles(
        side: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        # Tiles are small but expensive to score. An explicit partition count stops Spark from coalescing them.
        return side.select(
            "pool",
            F.pmod(F.xxhash64("id"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            F.col("profile").alias(alias),
        ).repartition(get_shuffle_partitions(profiles.sparkSession), *tile_keys)

    left, right = F.col("one"), F.col("other")
    pairs = (
        assign_tiles(block_members.where(is_probe), "one", "row", "column")
        .join(
            assign_tiles(block_members.where(~is_probe), "other", "column", "row").hint(
                "merge"
            ),
            tile_keys,
        )
        .where((left["id"] != right["id"]) & (right["standing"] >= left["standing"]))
        .where(_score_pair(left, right) >= MATCH_THRESHOLD)
        .select(left["id"].alias("id"), right["id"].alias("other_id"), left, right)
    )
    return pairs.distinct().withColumn("score", _score_pair(left, right))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the `target` for each profile `id`: its best match with equal or higher `standing`.

    If a profile's top two matches tie on `standing` and conflict, no links to or from it are kept. If it
    is also vague, it is flagged `is_ambiguous`, and even its own radio ids are not treated as one person.
    """
    left, right = F.col("one"), F.col("other")
    match_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(
            F.desc("other.standing"), F.desc("score"), "other_id"
        )
    )
    best, runner_up = (F.max(F.when(F.col("place") == rank, right)) for rank in (1, 2))
    top_matches = (
        matches.withColumn("place", match_rank)
        .where("place <= 2")
        .groupBy("id", left["standing"].alias("standing"))
        .agg(best.alias("one"), runner_up.alias("other"))
    )
    has_conflict = left["standing"].eqNullSafe(right["standing"]) & (
        _score_pair(left, right) < 0
    )
    top_matches = checkpoint_eagerly(
        top_matches.select(
            "id", "standing", left["id"].alias("target"), has_conflict.alias("is_torn")
        )
    )
    conflicting_targets = (
        top_matches.where("is_torn")
        .select("id", "is_torn")
        .toDF("target", "target_is_torn")
    )
    return salted_join(top_matches, conflicting_targets, "target", "id", "left").select(
        "id",
        F.when(~F.col("is_torn") & F.isnull("target_is_torn"), F.col("target")).alias(
            "target"
        ),
        (F.col("is_torn") & (F.col("standing") == 0)).alias("is_ambiguous"),
    )


def _score_pair(left: Column, right: Column) -> Column:
    def score_names(left_field: str, right_field: str) -> Column:
        a, b = left[left_field], right[right_field]
        are_both_common = (
            left[f"{left_field}_is_established"]
            & right[f"{right_field}_is_established"]
        )
        score = F.when(
            are_both_common & (F.length(a) == F.length(b)) & (a != b), CONFLICT_SCORE
        )
        if left_field == right_field == "name":
            score = score.when(
                (a != b) & ((a == _initial(b)) | (b == _initial(a))),
                INITIAL_MATCH_SCORE,
            )
            score = score.when(
                (a != b) & ((a == right["first_name"]) | (b == left["first_name"])),
                FIRST_NAME_MATCH_SCORE,
            )
        return score.otherwise(_score_spelling(a, b, FIELD_WEIGHTS[left_field]))

    name_score = F.greatest(
        score_names("name", "name") + score_names("surname", "surname"),
        score_names("name", "surname") + score_names("surname", "name"),
    )
    region_scores = (
        _score_region(left[name], right[name], FIELD_WEIGHTS[name])
        for name in ("state", "country")
    )
    return (
        name_score
        + _score_spelling(left["city"], right["city"], FIELD_WEIGHTS["city"])
        + sum(region_scores)
    )


def _score_spelling(a: Column, b: Column, weight: int) -> Column:
    """Score two spellings. A single typo costs one point per percent of their combined letters affected."""
    distance = F.levenshtein(a, b, 2)
    is_typo = (distance == 1) | (
        (distance == 2) & (F.sort_array(F.split(a, "")) == F.sort_array(F.split(b, "")))
    )
    n_affected = 2 - F.abs(F.length(a) - F.length(b))
    return (
        F.when(a.isNull() | b.isNull(), 0)
        .when(a == b, weight)
        .when(is_typo, weight - 100 * n_affected / (F.length(a) + F.length(b)))
        .otherwise(CONFLICT_SCORE)
    )


def _score_region(a: Column, b: Column, weight: int) -> Column:
    def is_abbreviation(short: Column, long: Column) -> Column:
        has_letters = long.startswith(_initial(short)) & F.forall(
            F.split(short, ""), long.contains
        )
        return has_letters & (2 * F.length(short) <= F.length(long))

    return (
        F.when(a.isNull() | b.isNull(), 0)
        .when(a == b, weight)
        .when(is_abbreviation(a, b) | is_abbreviation(b, a), weight / 2)
        .otherwise(CONFLICT_SCORE)
    )


def _normalize_text(column: Column | str) -> Column:
    """Lowercase, strip accents and keep only letters and digits. Return null if nothing remains."""
    unaccented = F.translate(
        column, "".join(_LATIN_LETTERS), "".join(_UNACCENTED_LETTERS)
    )
    return blank_to_null(F.regexp_replace(F.lower(unaccented), r"[^\p{L}\p{Nd}]+", ""))


def _initial(word: Column | str) -> Column:
    return F.left(word, F.lit(1))


def _deletion_variants(word: Column) -> Column:
    """Return the word and all of its single-character deletions.

    Two words share a variant if they differ by one inserted, deleted, substituted or moved character.
    """
    positions = F.sequence(F.lit(1), F.zeroifnull(F.length(word)) + 1)
    return F.transform(positions, lambda pos: F.overlay(word, F.lit(""), pos, 1))
