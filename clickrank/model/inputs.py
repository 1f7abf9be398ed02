"""Encode feature tables as numeric arrays with no missing values, as MLlib trees require."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.functions import quoted, quoted_columns
from clickrank.functions.numbers import nan_to_null
from clickrank.model.labelled_rows import LabelledRows
from clickrank.operators.click_rates import PRIOR, apply_click_rates, learn_click_rates
from clickrank.operators.columns import feature_names, require_columns
from clickrank.operators.ordered_encoding import ordered_target_encode
from clickrank.operators.vocabulary import CODE
from clickrank.runtime import files
from clickrank.runtime.parallel import run_parallel
from clickrank.runtime.scratch import store
from clickrank.schema import BID_ID, COLUMN_NAME, LABEL, VALUE
from clickrank.sources.codes import LinkedVocabulary
from clickrank.sources.stages import read_stage, write_stage

FEATURES = "_features"


def _rate_names(categorical: Sequence[str]) -> dict[str, str]:
    return {name: f"_rate_{index}" for index, name in enumerate(categorical)}


def _find_fill_values(table: DataFrame, categorical: Sequence[str]) -> dict[str, float]:
    """Return a sentinel below each numeric feature's minimum, so trees can split off nulls."""
    numeric = [name for name in feature_names(table) if name not in categorical]
    _, *minima = table.agg(
        F.count("*"), *(F.min(quoted(name)) for name in numeric)
    ).first()
    return {name: float(minimum or 0) - 1 for name, minimum in zip(numeric, minima)}


def _text_columns(df: DataFrame, columns: Sequence[str]) -> tuple[str, ...]:
    dtypes = dict(df.dtypes)
    return tuple(name for name in columns if dtypes[name] == "string")


@dataclass(frozen=True)
class InputEncoder:
    """Feature encoder fitted on training data and applied to other datasets.

    Attributes:
        categorical: Features that are target-encoded with their click rates.
        textual: Categorical features whose rates are keyed by strings, not integers or codes.
        rates: Materialised click rate of each category.
        fill_values: Sentinel that replaces missing values in each numeric feature.
        prior: Click rate for categories not seen in training.
        bound_codes: Vocabulary version of each numeric feature that holds category codes.
    """

    categorical: tuple[str, ...]
    textual: tuple[str, ...]
    rates: DataFrame
    fill_values: Mapping[str, float]
    prior: float = PRIOR
    bound_codes: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical: Sequence[str],
        group_stats: Sequence[DataFrame] = (),
    ) -> "InputEncoder":
        """Fit the encoder on a labelled feature table.

        Columns in ``group_stats`` are also treated as features. Only their minima are needed, so
        they do not have to be joined to ``df`` first.
        """
        rates, *fills = run_parallel(
            df.sparkSession,
            lambda: store(learn_click_rates(df, categorical), "click-rates"),
            *(
                partial(_find_fill_values, table, categorical)
                for table in (df, *group_stats)
            ),
        )
        fill_values = {name: value for fill in fills for name, value in fill.items()}
        return cls(
            tuple(categorical), _text_columns(df, categorical), rates, fill_values
        )

    @property
    def features(self) -> list[str]:
        """All feature names, in feature vector order."""
        return sorted([*self.categorical, *self.fill_values])

    def without(self, excluded: Collection[str]) -> "InputEncoder":
        """Return a copy of the encoder without the ``excluded`` features."""
        return replace(
            self,
            categorical=tuple(
                name for name in self.categorical if name not in excluded
            ),
            textual=tuple(name for name in self.textual if name not in excluded),
            fill_values={
                name: value
                for name, value in self.fill_values.items()
                if name not in excluded
            },
        )

    def by_value(self, codes: LinkedVocabulary | None) -> "InputEncoder":
        """Convert an encoder fitted on category ``codes`` to one that accepts decoded values."""
        if codes is None:
            return self
        coded_cols = [name for name in self.categorical if name in codes.versions]
        key = F.col(CODE).cast("string").alias(VALUE)
        code_lookup = codes.vocabulary.select(
            COLUMN_NAME, key, CODE, F.col(VALUE).alias("_text")
        )
        joined = self.rates.join(code_lookup, [COLUMN_NAME, VALUE], "left")
        return replace(
            self,
            textual=(*self.textual, *coded_cols),
            rates=joined.withColumn(VALUE, F.coalesce("_text", VALUE)).drop("_text"),
            bound_codes={
                name: codes.versions[name]
                for name in self.fill_values
                if name in codes.versions
            },
        )

    def for_codes(self, codes: LinkedVocabulary | None) -> "InputEncoder":
        """Convert the encoder to accept any table's ``codes``. The inverse of ``by_value``."""
        if codes is None:
            return self
        is_coded = F.col(COLUMN_NAME).isin(*codes.versions)
        joined = self.rates.drop(CODE).join(
            codes.vocabulary, [COLUMN_NAME, VALUE], "left"
        )
        key = F.when(is_coded, F.col(CODE).cast("string")).otherwise(F.col(VALUE))
        rates = joined.withColumn(VALUE, key).filter(F.isnotnull(VALUE)).drop(CODE)
        return replace(
            self,
            textual=tuple(name for name in self.textual if name not in codes.versions),
            rates=store(rates, "click-rates"),
            bound_codes=dict(self.bound_codes.items() - codes.versions.items()),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array, with one numeric value per feature. Labels are not used."""
        require_columns(df, self.features, "The feature table")
        if mismatched := set(_text_columns(df, self.categorical)) ^ set(self.textual):
            raise InputError(
                f"The model and the table differ in which columns hold codes: {sorted(mismatched)}"
            )
        if self.bound_codes:
            bound_cols = sorted(self.bound_codes)
            raise InputError(
                f"The model needs the codes it was fitted on: {bound_cols}"
            )
        with_rates = apply_click_rates(
            df, self.rates, _rate_names(self.categorical), self.prior
        )
        numeric_exprs = {name: F.col(quoted(name)) for name in self.fill_values}
        return with_rates.select(*quoted_columns(df), self.assemble(numeric_exprs))

    def assemble(self, numeric_exprs: Mapping[str, Column]) -> Column:
        """Build the ``features`` array from the numeric features and click rate columns."""
        elements = _rate_names(self.categorical) | self._filled(numeric_exprs)
        return F.array(*(elements[name] for name in self.features)).alias(FEATURES)

    def _filled(self, numeric_exprs: Mapping[str, Column]) -> dict[str, Column]:
        return {
            name: F.coalesce(
                nan_to_null(numeric_exprs[name].cast("double")), F.lit(fill_value)
            )
            for name, fill_value in self.fill_values.items()
        }

    def most_copies(self, train_df: DataFrame) -> int:
        """Return an upper bound on identical encoded rows, from the label and numeric features."""
        numeric_exprs = {
            name: F.col(quoted(name)).cast("float") for name in self.fill_values
        }
        counts = train_df.groupBy(
            F.hash(LABEL, *self._filled(numeric_exprs).values())
        ).count()
        return counts.agg(F.zeroifnull(F.max("count"))).first()[0]

    def save(self, path: str) -> None:
        """Write the click rates and encoder metadata to ``path``, overwriting existing ones."""
        write_stage(self.rates, f"{path}/rates", partition_by=())
        metadata = {
            "features": self.features,
            "categorical": self.categorical,
            "textual": self.textual,
            "fill_values": dict(self.fill_values),
            "prior": self.prior,
            "bound_codes": dict(self.bound_codes),
        }
        files.write_json(self.rates.sparkSession, f"{path}/inputs.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InputEncoder":
        """Load an encoder written by ``save``."""
        metadata = files.read_json(spark, f"{path}/inputs.json")
        if metadata is None:
            raise InputError(f"There is no saved model at {path}")
        return cls(
            tuple(metadata["categorical"]),
            tuple(metadata["textual"]),
            read_stage(spark, f"{path}/rates"),
            metadata["fill_values"],
            metadata["prior"],
            metadata["bound_codes"],
        )


def encode_training_rows(
    training: LabelledRows, categorical: Sequence[str], seed: int
) -> tuple[InputEncoder, DataFrame]:
    """Return a fitted encoder and the training rows encoded as ``(click, features)``.

    To prevent target leakage, a row's label is never used in its own features.
    """
    df = training.rows
    require_columns(df, categorical, "The feature table")
    numeric = [name for name in feature_names(df) if name not in categorical]

    def encode_categories() -> tuple[DataFrame, DataFrame]:
        # Numeric features only pass through the shuffle, so pack them at the trees' precision.
        packed = F.array(
            *(F.col(quoted(name)).cast("float") for name in numeric)
        ).alias("_numbers")
        inputs = df.select(BID_ID, LABEL, *categorical, packed)
        result = ordered_target_encode(
            inputs, _rate_names(categorical), seed, row_count=training.size
        )
        return result.rows, store(result.rates, "click-rates")

    (encoded, rates), fill_values = run_parallel(
        df.sparkSession, encode_categories, partial(_find_fill_values, df, categorical)
    )
    encoder = InputEncoder(
        tuple(categorical), _text_columns(df, categorical), rates, fill_values
    )
    numeric_exprs = {
        name: F.get("_numbers", index) for index, name in enumerate(numeric)
    }
    return encoder, encoded.select(LABEL, encoder.assemble(numeric_exprs))
