"""Size-code imputation for companies whose size is missing or not stated.

The registry's size code (such as ``01`` micro or ``03`` small) is missing on
some rows or given as ``00``; every other code counts as stated.  It correlates with the legal form,
the responsible person's role and, above all, the share capital.  The model
is a backed-off frequency table learned with grouped aggregations: for each
feature cell the likeliest known size code.  A cell's shares are blended with
those of the next coarser cell (legal form, role, capital band; legal form and
capital band; capital band alone; everything), so a cell with few rows mostly
repeats what the coarser ones say, and every row counts.  Learning and applying it are joins on small per-cell tables,
so both scale with the data and never gather a group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.operators.profiles import is_finite
from cadastral.session import checkpoint_root

UNSTATED = "00"
MAX_CODES = 100       # the most frequent stated codes; the model guesses no other
PRIOR_ROWS = 50.0     # rows that the coarser cell's shares weigh as much as

LEVELS = (
    ("natureza_juridica", "qualificacao_responsavel", "capital_band"),
    ("natureza_juridica", "capital_band"),
    ("capital_band",),
)


def capital_band(capital: Column | str = "capital_social") -> Column:
    """Order of magnitude of the capital: floor(log10(capital + 1)), -1 when unusable."""
    c = F.col(capital) if isinstance(capital, str) else capital
    return F.when(is_finite(c) & (c >= 0), F.floor(F.log10(c + F.lit(1.0))).cast("int")).otherwise(F.lit(-1))


def _features(companies: DataFrame) -> DataFrame:
    return companies.withColumn("capital_band", capital_band())


FEATURES = ("natureza_juridica", "qualificacao_responsavel", "capital_band")


def _grouping_id(keys: tuple[str, ...]) -> int:
    """``grouping_id()`` of a grouping set over ``FEATURES``:
    one bit per column left out, the first column the most significant."""
    return sum(1 << (len(FEATURES) - 1 - i) for i, name in enumerate(FEATURES) if name not in keys)


def is_stated(size: str = "cod_porte") -> Column:
    """Whether a row states a size code."""
    return F.coalesce(F.col(size) != UNSTATED, F.lit(False))


def fit_size_model(companies: DataFrame, prior_rows: float = PRIOR_ROWS) -> tuple[list[DataFrame], str | None]:
    """Per level the likeliest size of every feature cell, and the most frequent size of all.

    All levels are counted in one aggregation, as grouping sets told apart by
    ``grouping_id()``; the small table of counts is checkpointed once."""
    known = _features(companies).where(is_stated())
    checkpoint_root(companies.sparkSession)
    codes = sorted(row.cod_porte for row in known.groupBy("cod_porte").count()
                   .orderBy(F.desc("count"), "cod_porte").limit(MAX_CODES).collect())
    if not codes:
        return [], None
    counts = known.groupingSets([[], *map(list, LEVELS)], *FEATURES).agg(
        F.grouping_id().alias("gid"),
        *[F.count_if(F.col("cod_porte") == code).alias(f"n{place}") for place, code in enumerate(codes)]).checkpoint()
    top = counts.where(F.col("gid") == _grouping_id(())).first()
    places = range(len(codes))
    total = sum(top[f"n{place}"] for place in places)
    rows = reduce(Column.__add__, [F.col(f"n{place}") for place in places])
    coarser, model = None, []
    for i, keys in reversed(list(enumerate(LEVELS))):
        cells = counts.where(F.col("gid") == _grouping_id(keys))
        cells = cells.join(coarser, list(LEVELS[i + 1])) if coarser else cells.withColumns(
            {f"prior{place}": F.lit(top[f"n{place}"] / total) for place in places})
        shares = [(F.col(f"n{place}") + prior_rows * F.col(f"prior{place}")) / (rows + prior_rows) for place in places]
        # among equally likely codes the smallest
        best = F.array_max(F.array(*[F.struct(share.alias("share"), F.lit(-place).alias("place"), F.lit(codes[place]).alias("size"))
                                     for place, share in enumerate(shares)]))
        model.insert(0, cells.select(*keys, best["size"].alias(f"guess{i}")))
        coarser = cells.select(*keys, *[share.alias(f"prior{place}") for place, share in enumerate(shares)])
    return model, codes[max(places, key=lambda place: top[f"n{place}"])]


def predict_size(companies: DataFrame, model: list[DataFrame], default: str | None) -> DataFrame:
    """Add ``predicted_porte`` to every company row using the fitted model."""
    out = _features(companies)
    for keys, guesses in zip(LEVELS, model):
        out = out.join(guesses, list(keys), "left")
    names = [f"guess{i}" for i in range(len(model))]
    return out.withColumn("predicted_porte", F.coalesce(*names, F.lit(default).cast("string"))).drop(*names)


def impute_size_codes(companies: DataFrame, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Refined companies with ``cod_porte_imputed`` (the stated code where
    it is known, else the model's guess) and ``imputed`` (whether it was
    filled in)."""
    scored = predict_size(companies, *fit_size_model(companies, prior_rows))
    missing = ~is_stated()
    return scored.select(
        "cnpj", "razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social", "cod_porte",
        F.when(missing, F.col("predicted_porte")).otherwise(F.col("cod_porte")).alias("cod_porte_imputed"),
        missing.alias("imputed"))


def imputation_holdout_accuracy(companies: DataFrame, folds: int = 5,
                                prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """How well the size model predicts known codes it has not seen.

    Companies with a known size are split by a hash of key and name: one
    fold in ``folds`` is held out, the model is fitted on the rest and
    scored on it.  One row per true size code: ``cod_porte, held_out_rows,
    correct, accuracy``, plus the majority-class rate as ``baseline`` (the
    accuracy of always guessing the most frequent training code)."""
    known = companies.where(is_stated())
    held = F.pmod(F.xxhash64("cnpj", "razao_social"), F.lit(folds)) == 0
    train, test = known.where(~held), known.where(held)
    model, default = fit_size_model(train, prior_rows)
    scored = predict_size(test, model, default)
    total = scored.groupBy().agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col("cod_porte") == F.lit(default)).alias("hits"))
    per_size = scored.groupBy("cod_porte").agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.count_if(F.col("predicted_porte") == F.col("cod_porte")).alias("correct"))
    overall = scored.groupBy().agg(F.count(F.lit(1)).alias("held_out_rows"),
                                   F.count_if(F.col("predicted_porte") == F.col("cod_porte")).alias("correct")) \
        .select(F.lit("all").alias("cod_porte"), "held_out_rows", "correct")
    rows = per_size.unionByName(overall)
    # the baseline is one number: every row of the report carries it
    baseline_row = total.first()
    baseline = None if not baseline_row or not baseline_row["n"] else baseline_row["hits"] / baseline_row["n"]
    return rows.select("cod_porte", "held_out_rows", "correct",
                       (F.col("correct") / F.col("held_out_rows")).alias("accuracy"),
                       F.lit(baseline).cast("double").alias("baseline"))
