"""Test approximate and model-based results against exact values and held-out labels. All people are synthetic."""

import random
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartorio import Registry
from cartorio.model.tables import (
    CODES,
    COLUMN_STATISTICS,
    COMPANIES,
    DOWNLOADS,
    ESTABLISHMENTS,
    MAIN_TABLES,
    PARTNERS,
)
from cartorio.plans import estimates, identities
from cartorio.plans.identities import match_identities
from cartorio.plans.models import score_closure_risk
from cartorio.plans.table_quality import count_constraint_violations
from cartorio.queries import analytics, quality
from cartorio.sinks.scratch import Scratch
from cartorio.sources.tables import read_tables
from tests.support import MARCH, NOON, make_df, read_rows, to_sorted_tuples, run_sql


def test_table_statistics_are_persisted_and_within_tolerance(
    spark, large_tables, tmp_path
):
    Registry(spark, str(tmp_path), seed=large_tables).refresh_statistics()
    stats = {
        row[:2]: row[2:]
        for row in Registry(spark, str(tmp_path)).read(COLUMN_STATISTICS).collect()
    }
    assert len(stats) == sum(len(table.columns) for table in MAIN_TABLES)
    for table in MAIN_TABLES:
        rows = read_rows(large_tables, table)
        for column, data_type in table.columns.items():
            values = [row[column] for row in rows if row[column] is not None]
            max_length = (
                max(map(len, values), default=None) if data_type == "string" else None
            )
            assert stats[table.name, column][:3] == (
                len(rows),
                len(rows) - len(values),
                max_length,
            )
            assert stats[table.name, column][3] == pytest.approx(
                len(set(values)), rel=0.06, abs=1
            )


def test_statistics_handle_empty_strings_and_empty_tables(spark):
    tables = {
        "one": make_df(spark, CODES, [dict(grupo="")]),
        "none": make_df(spark, CODES, []),
    }
    assert to_sorted_tuples(
        estimates.column_statistics(tables).where("column_name IN ('grupo', 'codigo')")
    ) == [
        ("none", "codigo", 0, 0, None, 0),
        ("none", "grupo", 0, 0, None, 0),
        ("one", "codigo", 1, 1, None, 0),
        ("one", "grupo", 1, 0, 0, 1),
    ]


def test_companies_by_region(spark, large_tables):
    query = """
        SELECT ['town', 'state', '', 'all'][grouping(uf, municipio) + 1], uf, municipio,
               count(*), count(DISTINCT cnpj_basico)
        FROM estabelecimentos WHERE situacao_cadastral = '02' GROUP BY ROLLUP (uf, municipio)
    """
    exact = {row[:4]: row[4] for row in run_sql(large_tables, query)[1]}
    estimated = {
        row[:4]: row[4]
        for row in analytics.approx_companies_by_region(spark, large_tables).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.06, abs=1)
    assert estimates.companies_by_region(
        make_df(spark, ESTABLISHMENTS, [dict(situacao_cadastral="08")])
    ).isEmpty()


def test_capital_quantiles(spark, large_tables):
    capitals = defaultdict(list)
    for company in read_rows(large_tables, COMPANIES):
        if company["capital_social"] is not None:
            capitals[company["natureza_juridica"]].append(company["capital_social"])
    actual = analytics.approx_capital_quantiles(spark, large_tables).collect()
    assert {row[0]: row[1] for row in actual} == {
        legal_form: len(values) for legal_form, values in capitals.items()
    }
    for legal_form, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, capital in enumerate(sorted(capitals[legal_form]), start=1)
                if capital == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.003 * count + 1
            )


def test_capital_quantiles_preserve_decimal_precision(spark):
    max_capital = Decimal("9999999999999999.99")
    companies = make_df(
        spark,
        COMPANIES,
        [
            dict(natureza_juridica="1", capital_social=max_capital),
            dict(natureza_juridica="2"),
        ],
    )
    assert to_sorted_tuples(estimates.capital_quantiles(companies)) == [
        ("1", 1, max_capital, max_capital, max_capital)
    ]


def test_constraint_violations(spark):
    valid_row = dict(
        grupo="Cnaes", codigo="123", descricao="", snapshot_date=MARCH, data_carga=NOON
    )
    codes = make_df(
        spark,
        CODES,
        [valid_row, valid_row | {"descricao": None}, valid_row | {"grupo": "Motivos"}],
    )
    entry = dict(
        id=1,
        snapshot_date=MARCH,
        nome_arquivo="Cnaes.zip",
        grupo_arquivo="Cnaes",
        data_inicio=NOON,
    )
    downloads = make_df(
        spark,
        DOWNLOADS,
        [entry | {"status": "BAIXADO"}, entry | {"id": None, "status": "baixado"}],
    )
    report = count_constraint_violations(
        {CODES: codes, COMPANIES: make_df(spark, COMPANIES, []), DOWNLOADS: downloads}
    )
    assert to_sorted_tuples(report.where("violations > 0")) == [
        ("codigos", "required", "descricao", 1),
        ("codigos", "unique", "grupo,codigo", 2),
        ("codigos", "width", "codigo", 1),
        ("controle_downloads", "allowed", "status", 1),
        ("controle_downloads", "required", "id", 1),
        ("controle_downloads", "unique", "snapshot_date,nome_arquivo", 2),
    ]


def test_only_unchecked_tables_violate_constraints(spark, tables):
    violations = {
        row[:3]: row[3]
        for row in quality.constraint_violations(spark, tables).collect()
        if row[3]
    }
    assert {name.partition("_")[0] for name, _, _ in violations} == {"unchecked"}
    over_width_query = "FROM unchecked_rows WHERE table_name = 'unchecked_empresas' AND length(razao_social) > 150"
    assert violations.get(("unchecked_empresas", "width", "razao_social"), 0) == len(
        run_sql(tables, over_width_query)[1]
    )


def exact_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize(
    "size, with_chain",
    [("tables", False), ("large_tables", False), ("large_tables", True)],
)
def test_closure_risk_is_calibrated_and_no_worse_than_age_baseline(
    spark, request, size, with_chain
):
    establishments, companies = read_tables(
        spark, request.getfixturevalue(size), ESTABLISHMENTS, COMPANIES
    )
    if with_chain:
        chain_key = (
            companies.where("porte_empresa = '05'").agg(F.min("cnpj_basico")).first()[0]
        )
        skewed_key = F.when(F.xxhash64("cnpj_completo") % 3 == 0, chain_key).otherwise(
            F.col("cnpj_basico")
        )
        establishments = establishments.withColumn("cnpj_basico", skewed_key)
    risk = score_closure_risk(establishments, companies)
    labelled = establishments.where("situacao_cadastral IN ('02', '08')").selectExpr(
        "cnpj_completo",
        "int(situacao_cadastral = '08') AS closed",
        "coalesce(-unix_date(data_inicio_atividade), -1e9) AS age",
    )
    scored = risk.scores.join(labelled, "cnpj_completo", "full").toPandas()
    assert (
        scored.cnpj_completo.is_unique
        and (scored.label == scored.closed).all()
        and scored.score.between(0, 1).all()
    )
    assert risk.held_out_auc == pytest.approx(
        exact_auc(scored.label, scored.score), abs=1e-9
    )
    assert risk.held_out_auc > exact_auc(scored.label, scored.age) - 0.005
    assert scored.score.mean() == pytest.approx(scored.label.mean(), abs=0.02)


def test_closure_risk_has_no_label_leakage_within_company(spark, tables):
    establishments, companies = read_tables(spark, tables, ESTABLISHMENTS, COMPANIES)
    largest_company = establishments.agg(F.mode("cnpj_basico")).first()[0]
    company_df = establishments.where(F.col("cnpj_basico") == largest_company)
    flipped = establishments.exceptAll(company_df).union(
        company_df.replace({"02": "08", "08": "02"}, subset="situacao_cadastral")
    )
    before, after = (
        dict(
            to_sorted_tuples(
                score_closure_risk(df, companies).scores.join(
                    company_df, "cnpj_completo"
                ),
                "cnpj_completo",
                "score",
            )
        )
        for df in (establishments, flipped)
    )
    assert len(before) > 10 and after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize(
    "statuses",
    [[], ["08"], ["02"] * 20, ["02", "08"] * 10],
    ids=["none", "one", "one label", "no facts"],
)
def test_closure_risk_handles_degenerate_training_data(spark, statuses):
    rows = [
        dict(cnpj_completo=str(n), cnpj_basico=str(n), situacao_cadastral=status)
        for n, status in enumerate(statuses)
    ]
    scores = score_closure_risk(
        make_df(spark, ESTABLISHMENTS, rows), make_df(spark, COMPANIES, [])
    ).scores
    assert scores.where("score BETWEEN 0 AND 1").count() == len(statuses)


def make_partner_row(
    name: str,
    tax_id: str | None,
    company: str = "1",
    kind: str = "2",
    country: str | None = None,
) -> dict:
    return dict(
        cnpj_basico=company,
        identificador_socio=kind,
        nome_socio_razao_social=name,
        cnpj_cpf_socio=tax_id,
        pais=country,
    )


def run_person_matching(
    spark, people: list[list[dict]]
) -> tuple[list, set[frozenset], set[frozenset]]:
    """Return the matched rows and the expected and actual clusters of row IDs, one cluster per person."""
    rows = [
        row | {"id_socio": 100 * person + i}
        for person, person_rows in enumerate(people)
        for i, row in enumerate(person_rows)
    ]
    matched = match_identities(make_df(spark, PARTNERS, rows)).collect()
    expected = defaultdict(set)
    actual = defaultdict(set)
    for row in matched:
        expected[row.id_socio // 100].add(row.id_socio)
        actual[row.person_id].add(row.id_socio)
    return (
        matched,
        set(map(frozenset, expected.values())),
        set(map(frozenset, actual.values())),
    )


def test_identity_matching_on_known_examples(spark):
    tax_id = "***123456**"
    spellings = ["JOSÉ GONÇALVES"] * 2 + [
        "Jose  Goncalves",
        "JOSE GONCALVE",
        "JOSE GONCLAVES",
    ]
    unrelated_names = [
        "ADRIANA COSTA",
        "ARIANA COSTAS",
        "ADRIEL PEREIRA",
        "ARISTIDES LIMA",
    ]
    people = [
        [
            make_partner_row(name, tax_id, company=str(i))
            for i, name in enumerate(spellings)
        ]
        + [make_partner_row("", tax_id, company="2")],
        [make_partner_row("MARIA SOUZA", tax_id, company="1")],
        [make_partner_row("", tax_id, company="1")],
        [make_partner_row("JOSÉ GONÇALVES", "***654321**")],
        [
            make_partner_row("ANA LI", tax_id, company="7"),
            make_partner_row("ANA LU", tax_id, company="7"),
        ],
        *[[make_partner_row(name, tax_id, "8")] for name in unrelated_names],
        [
            make_partner_row("JOHN SMITHERS", None, kind="3", country="249"),
            make_partner_row("John Smithers", None, "2", "3", "249"),
        ],
        [make_partner_row("JOAN SMITHERS", None, kind="3", country="249")],
        [make_partner_row("JOHN SMITHERS", None, kind="3", country="628")],
        [make_partner_row("HOLDING S.A.", "11111111000191", kind="1")],
    ]
    matched, expected, actual = run_person_matching(spark, people)
    assert actual == expected and len(expected) == len(people) - 1
    assert {row.person_name for row in matched if row.person_id == 0} == {
        "JOSÉ GONÇALVES"
    }
    assert {
        row.id_socio: row.matched_by
        for row in matched
        if not row.nome_socio_razao_social
    } == {
        5: "number_and_company",
        200: "nothing",
    }


def test_identity_matching_with_many_people_per_tax_id(spark, no_broadcasts):
    rng = random.Random(4)

    def add_typo(name: str) -> str:
        i = rng.randrange(len(name))
        return rng.choice(
            [
                name.lower(),
                name[:i] + name[i + 1 :],
                name[:i] + "Ç" + name[i:],
                name[:i] + "X" + name[i + 1 :],
            ]
        )

    people = []
    for person in range(600):
        name = " ".join(
            "".join(rng.choices("ABCDEFGILMNOPRSTUV", k=6)) for _ in range(2)
        )
        tax_id = f"***{1 if person % 3 == 0 else rng.randrange(2, 100):06d}**"
        people.append(
            [
                make_partner_row(spelling, tax_id)
                for spelling in (name, add_typo(name), add_typo(name))
            ]
        )
    _, expected, actual = run_person_matching(spark, people)
    assert actual == expected and len(expected) == 600


def test_unrelated_names_sharing_a_tax_id_do_not_inflate_materialized_rows(
    spark, monkeypatch
):
    materialized, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda *args: materialized.append(original_keep(*args)) or materialized[-1],
    )
    rng = random.Random(7)
    names = ["".join(rng.choices("ABCDEFGILMNOPRSTUV", k=20)) for _ in range(400)]
    _, expected, actual = run_person_matching(
        spark,
        [
            [make_partner_row(name, f"***{1 + i // 8:06d}**")]
            for i, name in enumerate(names)
        ],
    )
    assert actual == expected and len(expected) == 400
    assert sum(df.count() for df in materialized) <= 2 * 400


@pytest.mark.parametrize("crowded_above", [0, 12, 1000])
def test_identity_matching_is_independent_of_block_size_threshold(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(identities, "_CROWDED_ABOVE", crowded_above)
    rng = random.Random(8)
    letters = "ABØ字𠀀"

    def generate_single_edits(name: str) -> set[str]:
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        edits = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ["", *letters]
            for skip in (0, 1)
        }
        return edits | {head + tail[1::-1] + tail[2:] for head, tail in splits}

    people = []
    for tax_id in range(1, 151):
        clusters = []
        for name in (
            "".join(rng.choices(letters, k=rng.randint(1, 5)))
            for _ in range(tax_id % 25)
        ):
            matches = [
                cluster
                for cluster in clusters
                if generate_single_edits(name).intersection(cluster)
            ]
            clusters = [cluster for cluster in clusters if cluster not in matches] + [
                sum(matches, [name])
            ]
        people += [
            [make_partner_row(name, f"***{tax_id:06d}**") for name in cluster]
            for cluster in clusters
        ]
    _, expected, actual = run_person_matching(spark, people)
    assert actual == expected and len(expected) == len(people)
