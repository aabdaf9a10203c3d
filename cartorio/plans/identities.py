"""Entity resolution for people across companies and snapshots.

Personal tax IDs (CPFs) are masked to six visible digits, so they are not unique, and names vary in case, accents and
typos. Neither identifies a person alone, so matching combines an exact masked CPF with a fuzzy name match.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartorio.model.vocabulary import FOREIGN_PARTNER, PERSON_PARTNER
from cartorio.operators.graph import connected_components, build_star_edges
from cartorio.operators.joins import join_dimensions
from cartorio.operators.rows import with_pushdown_barrier
from cartorio.sinks.scratch import Scratch

_ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x180))
    if c.isupper() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)

# Names are only matched within a block. The blocking key is the masked CPF, or the country if there is no CPF.
_NAME_VARIANT_KEY = ["block", "nome_socio_razao_social"]

# Maximum name variants per CPF for pairwise comparison. Affects only the matching strategy, never the result.
_CROWDED_ABOVE = 256


def normalize_name(name: Column) -> Column:
    """Uppercase a name and remove accents, punctuation and spaces."""
    return F.regexp_replace(
        F.translate(F.upper(name), _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]+", ""
    )


def match_identities(partners: DataFrame) -> DataFrame:
    """Return individuals' partner rows with a ``person_id`` and their most frequent name variant as ``person_name``.

    Rows match if their masked CPFs are equal and their normalized names differ by at most one deletion, insertion,
    substitution or transposition. Matches are transitive. Without a usable CPF, country and normalized name must match
    exactly. An unnamed row is assigned to the person with the same CPF in the same company, if there is exactly one.

    ``matched_by`` is 'number_and_name', 'name_and_country', 'number_and_company' or, for an unmatched row treated as a
    separate person, 'nothing'. ``person_id`` is the minimum ``id_socio`` among the person's named rows.
    """
    scratch = Scratch(partners.sparkSession)
    has_number = F.coalesce(F.col("cnpj_cpf_socio").rlike("[1-9]"), F.lit(False))
    people = partners.filter(
        F.col("identificador_socio").isin(PERSON_PARTNER, FOREIGN_PARTNER)
    ).withColumns(
        {
            "has_number": has_number,
            "has_name": F.col("nome_socio_razao_social").rlike(r"[\p{L}\p{N}]"),
            "block": F.when(has_number, F.col("cnpj_cpf_socio")).otherwise(
                F.concat_ws(" ", F.lit("country"), "pais")
            ),
        }
    )
    named = people.filter("has_name")
    variants = scratch.keep(
        named.groupBy(*_NAME_VARIANT_KEY, "has_number")
        .agg(F.min("id_socio").alias("node"), F.count("*").alias("uses"))
        .withColumn("folded", normalize_name(F.col("nome_socio_razao_social")))
    )
    person_lookup = scratch.keep(
        _assign_person_ids(variants, _match_name_variants(variants, scratch))
    )
    named = join_dimensions(
        named, _NAME_VARIANT_KEY, person_lookup, spread_by="id_socio"
    )
    unnamed = _match_unnamed_partners(people.filter("NOT has_name"), named)

    matched_by = (
        F.when(F.isnull("person_id"), "nothing")
        .when(~F.col("has_name"), "number_and_company")
        .when(F.col("has_number"), "number_and_name")
        .otherwise("name_and_country")
    )
    return named.unionByName(unnamed).select(
        "id_socio",
        "cnpj_basico",
        "snapshot_date",
        "nome_socio_razao_social",
        "cnpj_cpf_socio",
        F.coalesce("person_id", "id_socio").alias("person_id"),
        "person_name",
        matched_by.alias("matched_by"),
    )


def _match_name_variants(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """Build edges between name variants of the same person.

    Small CPF blocks are compared pairwise, which shuffles each variant once. Skewed blocks are linked by fuzzy match
    keys instead, which produces dozens of rows per variant but avoids generating pairs and spreads the work across all
    tasks. Both strategies produce the same clusters.
    """
    sizes = (
        variants.filter("has_number")
        .groupBy("block")
        .agg((F.count("*") > _CROWDED_ABOVE).alias("is_crowded"))
    )
    variants = join_dimensions(
        variants, ["block"], scratch.keep(sizes.filter("is_crowded")), spread_by="node"
    )
    pairwise_edges = _pairs_within_one_edit(
        variants.filter("has_number AND is_crowded IS NULL")
    )

    match_keys = F.when(
        F.col("has_number"), _fuzzy_match_keys(F.col("folded"))
    ).otherwise(F.array("folded"))
    keyed = variants.filter("is_crowded OR NOT has_number").select(
        "node", "block", F.explode(match_keys).alias("form")
    )
    return pairwise_edges.unionByName(
        build_star_edges(scratch.keep(keyed), "node", ["block", "form"])
    ).distinct()


def _pairs_within_one_edit(variants: DataFrame) -> DataFrame:
    """Build edges between name variants in the same block that share a fuzzy match key."""
    left, right = (
        variants.selectExpr("block", f"node AS {side}", f"folded AS name_{side}")
        for side in "ab"
    )
    # The threshold is 2 because a transposition counts as two edits. Keys are built only for the few remaining pairs.
    candidates = left.join(right, "block").filter(
        (F.col("a") < F.col("b")) & (F.levenshtein("name_a", "name_b", 2) >= 0)
    )
    shares_key = F.arrays_overlap(
        _fuzzy_match_keys(F.col("name_a")), _fuzzy_match_keys(F.col("name_b"))
    )
    return (
        with_pushdown_barrier(candidates, "shares_form", shares_key)
        .filter("shares_form")
        .select("a", "b")
    )


def _fuzzy_match_keys(normalized: Column) -> Column:
    """Return the normalized name plus a match key for every possible single edit.

    Each edit key replaces a character with a wildcard, inserts a wildcard, or marks two adjacent characters as
    unordered. Two names share a key if and only if they differ by at most one edit.
    """

    def edit_keys_at(position: Column) -> Column:
        first = F.substring(normalized, position, 1)
        second = F.substring(normalized, position + 1, 1)
        sorted_pair = F.concat(
            F.lit("("), F.least(first, second), F.greatest(first, second), F.lit(")")
        )
        masks = [(F.lit("?"), 1), (F.lit("?"), 0), (sorted_pair, 2)]
        return F.array(
            *[F.overlay(normalized, mask, position, length) for mask, length in masks]
        )

    edit_keys = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(normalized) + 1), edit_keys_at)
    )
    return F.array_union(F.array(normalized), edit_keys)


def _assign_person_ids(variants: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each name variant to a ``person_id`` and ``person_name`` using connected components."""
    clusters = connected_components(edges)
    most_frequent_name = F.max_by(
        "nome_socio_razao_social", F.struct("uses", -F.col("node"))
    )
    names = (
        variants.join(clusters, "node")
        .groupBy("component")
        .agg(most_frequent_name.alias("person_name"))
    )
    clusters = join_dimensions(clusters, ["component"], names, spread_by="node")
    return variants.join(clusters, "node", "left").selectExpr(
        *_NAME_VARIANT_KEY,
        "coalesce(component, node) AS person_id",
        "coalesce(person_name, nome_socio_razao_social) AS person_name",
    )


def _match_unnamed_partners(unnamed: DataFrame, named: DataFrame) -> DataFrame:
    """Match each unnamed row to the person with the same masked CPF and company, if there is exactly one."""
    join_key = ["block", "cnpj_basico"]
    unique_matches = (
        named.filter("has_number")
        .groupBy(*join_key)
        .agg(
            F.min(F.struct("person_id", "person_name")).alias("first"),
            F.max("person_id").alias("last_id"),
        )
        .filter("first.person_id = last_id")
        .select(*join_key, "first.*")
    )
    return join_dimensions(unnamed, join_key, unique_matches, spread_by="id_socio")
