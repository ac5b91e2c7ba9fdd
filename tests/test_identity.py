"""Test pseudonymization, name variant matching and namesake disambiguation. All names are fictional."""

from pyspark.sql import functions as F

from chairside.identity.audit import audit_name_collisions, find_heavy_hitter_clients
from chairside.identity.namesakes import split_namesakes
from chairside.identity.pseudonyms import (
    CLIENT,
    IdentityMap,
    identity_store,
    assign_pseudonyms,
)
from chairside.identity.queries import (
    approx_heavy_clients,
    extend_identity_map,
    split_merged_namesakes,
)
from chairside.identity.variants import name_variant_groups, outreach_after_name_merge
from chairside.marts.queries import client_visits
from chairside.settings import AS_OF
from chairside.sources.tables import read_table
from tests.exports import make_grid_rows, make_salon_exports
from tests.odd_data import write_edge_case_tables
from tests.support import (
    days_ago,
    make_regular_client_sales,
    run_sql,
    sale,
    save_tables,
    stopped_at,
    table,
    collect_sorted_tuples,
    make_visits_df,
)


def make_client_identity_rows(**names):
    return [
        {"entity": "client", "pseudo_id": pseudo_id, "name_key": name}
        for pseudo_id, name in names.items()
    ]


def test_pseudonym_sequence_continues_from_max_id_past_four_digits(spark):
    existing_identities = table(
        spark,
        "identity_map",
        make_client_identity_rows(client_9998="al", client_999="bo", guest="cy"),
    )
    name_occurrences = [
        ("client", "eve", 2),
        ("client", "di", 3),
        ("client", "al", 1),
        ("stylist", "al", 4),
        ("client", None, 0),
    ]
    new_identities = assign_pseudonyms(
        spark.createDataFrame(
            name_occurrences, "entity string, name_key string, place int"
        ),
        existing_identities,
    )
    assert collect_sorted_tuples(new_identities, "name_key", "pseudo_id") == [
        ("al", "stylist_0001"),
        ("di", "client_10000"),
        ("eve", "client_9999"),
    ]


def test_extend_identity_map_is_crash_safe_and_idempotent(spark, tmp_path):
    existing_identities = make_client_identity_rows(client_0007="bo tamm")
    data_dir = save_tables(
        tmp_path,
        identity_map=existing_identities,
        report_rows=make_grid_rows(make_salon_exports()),
    )
    output_dir = str(tmp_path / "out")
    with stopped_at("identity_map", step=1):
        extend_identity_map(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        identity_store(spark, f"{output_dir}/identities").read()
    ) == [("client", "bo tamm", "client_0007")]
    extended_identities = collect_sorted_tuples(
        extend_identity_map(spark, data_dir, output_dir)
    )
    assert ("client", "mary-jo o'neil", "client_0008", True) in extended_identities
    assert (
        collect_sorted_tuples(extend_identity_map(spark, data_dir, output_dir))
        == extended_identities
    )


def test_with_name_preserves_rows_with_unmatched_pseudonyms(spark):
    identities = IdentityMap(
        table(spark, "identity_map", make_client_identity_rows(a="émile o'neil"))
    )
    df = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    result = identities.with_name(df, CLIENT, "id", "name")
    assert collect_sorted_tuples(result) == [
        (None, None),
        ("a", "Émile O'Neil"),
        ("b", None),
    ]


def test_name_variants_group_single_edits_transitively_but_not_transpositions(spark):
    single_edit_rows = make_client_identity_rows(
        c2="ana lee", c1="ana léa", c3="ana lea", c4="ana le", c5="xana lee"
    )
    transposition_rows = make_client_identity_rows(
        c6="bo tamm", c7="bo tmam", c8="ob tamm"
    )
    groups = collect_sorted_tuples(
        name_variant_groups(
            table(spark, "identity_map", single_edit_rows + transposition_rows)
        )
    )
    assert groups == [
        *((f"c{n}", "c1", 5) for n in range(1, 6)),
        *((f"c{n}", f"c{n}", 1) for n in range(6, 9)),
    ]


def test_thousands_of_mutual_variants_form_one_group(spark):
    identity_rows = make_client_identity_rows(
        **{f"c{number:04d}": f"li {chr(0x4E00 + number)}" for number in range(5_000)}
    )
    groups = name_variant_groups(table(spark, "identity_map", identity_rows))
    assert collect_sorted_tuples(groups.groupBy("group_id", "group_size").count()) == [
        ("c0000", 5_000, 5_000)
    ]


def test_merging_name_variants_adds_and_removes_outreach_clients(spark):
    identities = table(
        spark,
        "identity_map",
        make_client_identity_rows(
            a1="ana lee", a2="ana lea", b1="bo tamm", b2="bo tam"
        ),
    )
    misspelled_return_sales = [
        *make_regular_client_sales("a1", [30, 30], 100),
        sale("a2", days_ago(10)),
    ]
    split_history_sales = [
        *make_regular_client_sales("b1", [60], 100),
        sale("b2", days_ago(130)),
    ]
    visits = make_visits_df(
        spark,
        misspelled_return_sales
        + split_history_sales
        + make_regular_client_sales("unmapped", [30, 30], 100),
    )
    outreach_rows = collect_sorted_tuples(
        outreach_after_name_merge(visits, identities, AS_OF),
        "client_id",
        "n_visits",
        "merged_ids",
        "listed_before",
    )
    assert outreach_rows == [("b1", 3, 2, False), ("unmapped", 3, 1, True)]


def test_audit_sorts_by_visits_then_id_with_null_visit_rate_for_single_day(spark):
    visits = make_visits_df(
        spark,
        [*make_regular_client_sales("b", [365], 1), sale("c", AS_OF), sale("B", AS_OF)],
    )
    audit = audit_name_collisions(
        visits,
        table(spark, "identity_map", []),
        table(spark, "raw_customers", [{}]),
        top=2,
    )
    assert [
        (row.client_id, row.visits_per_year, row.customer_rows)
        for row in audit.collect()
    ] == [
        ("b", 2.0, 1),
        ("B", None, 1),
    ]


def test_heavy_hitters_match_exact_counts_above_threshold(spark, medium_data):
    query = """
        SELECT client_id, count(*) FROM raw_transactions WHERE client_id IS NOT NULL GROUP BY 1
        HAVING count(*) > 0.002 * (SELECT count(client_id) FROM raw_transactions) ORDER BY 1
    """
    expected = [tuple(row.values()) for row in run_sql(medium_data, query).to_pylist()]
    assert collect_sorted_tuples(approx_heavy_clients(spark, medium_data)) == expected


def test_detects_heavy_hitter_just_above_threshold_in_high_cardinality_data(spark):
    transactions = spark.range(100_000).selectExpr(
        "CASE WHEN id % 490 = 0 THEN 'heavy' WHEN id > 9 THEN string(id) END AS client_id"
    )
    assert collect_sorted_tuples(find_heavy_hitter_clients(transactions)) == [
        ("heavy", 205)
    ]


def test_namesakes_are_disambiguated_by_dates_and_stylist(spark):
    records = [
        ("a", "2020-01-01", "2024-06-01"),
        ("a", "2024-03-01", "2025-01-01"),
        ("a", "2024-03-01", "2024-09-01"),
    ]
    records += [
        ("a", None, None),
        ("b", "2020-01-01", "2021-01-01"),
        (None, "2020-01-01", None),
    ]
    customers = [
        dict(zip(("client_id", "customer_since", "last_visit"), record, strict=True))
        for record in records * 2
    ]
    expected = {
        ("a", "2023-01-01", "s2"): ("a#1", 2, "dates"),
        ("a", "2024-03-01", "s2"): ("a#2", 2, "stylist"),
        ("a", "2024-04-01", "s1"): ("a#1", 2, "stylist"),
        ("a", "2024-05-01", None): ("a#1", 2, "ambiguous"),
        ("a", "2024-06-01", "s1"): ("a#1", 2, "last_visit"),
        ("a", "2024-06-02", "s1"): ("a#2", 2, "dates"),
        ("a", "2025-01-01", "s2"): ("a#2", 2, "last_visit"),
        ("a", "2025-02-01", "s2"): ("a", 2, "unmatched"),
        ("b", "2025-02-01", "s2"): ("b", 1, "single"),
    }
    visits = make_visits_df(
        spark,
        [
            sale(client, visit_date, stylist_id=stylist)
            for client, visit_date, stylist in expected
        ],
    )
    result = collect_sorted_tuples(
        split_namesakes(visits, table(spark, "raw_customers", customers))
    )
    assert [row[3:] for row in result] == list(expected.values())


def test_placeholder_client_is_not_split(spark):
    customers = [
        {
            "client_id": "w",
            "customer_since": f"202{n}-01-01",
            "last_visit": f"2025-0{n}-01",
        }
        for n in (1, 2)
    ]
    visits = make_visits_df(spark, [sale("w", "2025-01-01")])
    result = split_namesakes(visits, table(spark, "raw_customers", customers), ["w"])
    assert collect_sorted_tuples(result, "person_id", "evidence") == [
        ("w", "placeholder")
    ]


def test_split_namesakes_recovers_clients_merged_in_pairs(spark, medium_data):
    merged_id = F.floor(F.substring_index("client_id", "_", -1).cast("int") / 2).cast(
        "string"
    )
    customers = read_table(spark, medium_data, "raw_customers").dropna(
        subset=["customer_since", "last_visit"]
    )
    visits = (
        client_visits(spark, medium_data)
        .filter("client_id != 'client_0001'")
        .join(customers, "client_id", "left_semi")
    )
    ground_truth = visits.groupBy(merged_id.alias("client_id"), "visit_date").agg(
        F.max("client_id").alias("person"),
        F.max_by("stylist_id", "client_id").alias("stylist_id"),
    )
    resolved_visits = split_namesakes(
        ground_truth, customers.withColumn("client_id", merged_id)
    ).join(ground_truth, ["client_id", "visit_date"])

    def compute_purity(group_col, label_col):
        group_counts = (
            resolved_visits.groupBy(group_col, label_col)
            .count()
            .groupBy(group_col)
            .agg(F.max("count").alias("most"), F.sum("count").alias("n"))
        )
        return group_counts.agg(F.sum("most") / F.sum("n")).first()[0]

    assert compute_purity("client_id", "person") < 0.85
    assert compute_purity("person_id", "person") > 0.93
    assert compute_purity("person", "person_id") > 0.93


def test_split_namesakes_preserves_all_visits_in_edge_case_data(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=3)
    key_columns = "client_id", "visit_date", "stylist_id"
    assert collect_sorted_tuples(
        split_merged_namesakes(spark, data_dir), *key_columns
    ) == collect_sorted_tuples(client_visits(spark, data_dir), *key_columns)
