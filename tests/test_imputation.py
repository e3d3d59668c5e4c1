from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadastral.operators.imputation import capital_band, fit_size_model, impute_size_codes, is_stated, predict_size
from cadastral.operators.refine import silver_companies
from tests.conftest import read


def test_imputation_fills_only_missing_codes(spark, sf001):
    companies = silver_companies(read(spark, sf001, "empresas_porte"))
    rows = impute_size_codes(companies).collect()
    assert len(rows) == companies.count()
    stated = {r.cod_porte for r in rows} - {None, "00"}
    for r in rows:
        missing = r.cod_porte is None or r.cod_porte == "00"
        assert r.imputed == missing
        assert r.cod_porte_imputed == (r.cod_porte if not missing else r.cod_porte_imputed)
        if missing:
            assert r.cod_porte_imputed in stated


def test_model_is_the_majority_per_cell(spark, sf001):
    companies = silver_companies(read(spark, sf001, "empresas"))
    model, _ = fit_size_model(companies, prior_rows=0)
    known = companies.where(is_stated()).withColumn("capital_band", capital_band())
    counts = defaultdict(Counter)
    for r in known.select("capital_band", "cod_porte").collect():
        counts[r.capital_band][r.cod_porte] += 1
    want = {b: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for b, c in counts.items()}
    got = {r.capital_band: r.guess2 for r in model[2].collect()}
    assert got == want


def test_held_out_accuracy_beats_majority_baseline(spark, data_root):
    import os
    companies = silver_companies(read(spark, os.path.join(data_root, "sf0.1"), "empresas"))
    known = companies.where(is_stated())
    held = F.pmod(F.xxhash64("cnpj", "razao_social"), F.lit(5)) == 0
    train, test = known.where(~held), known.where(held)
    model, default = fit_size_model(train)
    scored = predict_size(test, model, default)
    total = scored.count()
    hits = scored.where(F.col("predicted_porte") == F.col("cod_porte")).count()
    baseline = test.where(F.col("cod_porte") == default).count()
    assert total > 0 and hits >= baseline


def test_hidden_codes_come_back(spark, data_root):
    import os
    companies = silver_companies(read(spark, os.path.join(data_root, "sf0.1"), "empresas_porte"))
    hidden = is_stated() & (F.pmod(F.xxhash64("*"), F.lit(10)) == 0)
    marked = companies.withColumn("hide", hidden)
    kept = marked.withColumn("razao_social", F.when(F.col("hide"), F.col("cod_porte"))) \
        .withColumn("cod_porte", F.when(~F.col("hide"), F.col("cod_porte")))
    found = impute_size_codes(kept.drop("hide")).where("razao_social IS NOT NULL")
    rows, right = found.agg(F.count("*"), F.count_if(F.col("cod_porte_imputed") == F.col("razao_social"))).first()
    assert rows > 4000 and right >= 0.75 * rows


def test_holdout_report_is_consistent(spark, sf001):
    from cadastral.operators.imputation import imputation_holdout_accuracy
    companies = silver_companies(read(spark, sf001, "empresas"))
    rows = {r.cod_porte: r for r in imputation_holdout_accuracy(companies).collect()}
    parts = [r for k, r in rows.items() if k != "all"]
    assert rows["all"].held_out_rows == sum(r.held_out_rows for r in parts)
    assert rows["all"].correct == sum(r.correct for r in parts)
    assert all(0 <= r.accuracy <= 1 for r in rows.values())
    assert rows["all"].accuracy >= rows["all"].baseline


def test_small_cells_lean_on_coarser_ones(spark):
    """One odd company does not outvote the many with the same capital; without any known size there is no guess."""
    rows = [("a", "x", 1, 1, 10.0, "03")] * 40 + [("b", "y", 2, 1, 10.0, "01"), ("c", "z", 2, 1, 10.0, None)]
    companies = spark.createDataFrame(rows, "cnpj string, razao_social string, natureza_juridica int, "
                                            "qualificacao_responsavel int, capital_social double, cod_porte string")
    assert impute_size_codes(companies).where("imputed").first().cod_porte_imputed == "03"
    assert impute_size_codes(companies.where("cod_porte IS NULL")).first().cod_porte_imputed is None
