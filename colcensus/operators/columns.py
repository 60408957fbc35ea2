"""Unpivot the columns of any number of tables into one long-format table, scanning each table once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce, wraps
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    VarcharType,
    VariantType,
)

from colcensus.functions import (
    as_number,
    as_timestamp,
    column_named,
    looks_numeric,
    named,
    render_text,
)
from colcensus.functions.numbers import normalize_number
from colcensus.functions.text import (
    is_text_comparable,
    get_comparable_type,
    plain_value,
)
from colcensus.operators.frames import create_local_table, union_all
from colcensus.operators.parallelism import (
    limit_task_count,
    scale_shuffle_partitions,
    spread,
    spread_thinly,
)
from colcensus.workspace import materialize

Tables = Mapping[str, DataFrame]
PassthroughColumn = Column | Callable[[DataFrame], Column]
Repartitioner = Callable[[DataFrame], DataFrame]

_DIGEST_LENGTH = 64
_COMMON_TYPE_DIGITS = 30


@dataclass(frozen=True)
class SourceColumn:
    """A column of a source table. Its ``id`` replaces the table and column names in shuffles."""

    id: int
    table: str
    name: str
    dtype: DataType
    frame: int
    position: int

    @property
    def is_string(self) -> bool:
        return isinstance(self.dtype, (StringType, CharType, VarcharType))

    @property
    def is_integer(self) -> bool:
        return isinstance(self.dtype, IntegralType)

    @property
    def is_exact_number(self) -> bool:
        return isinstance(self.dtype, (IntegralType, DecimalType))


class ColumnSet:
    """A selection of columns that builds long-format tables of their cells and value counts.

    A long-format table has a ``column_id``, the value's ``text``, and one *slot* (a typed value
    column) per data type in the selection. Each cell populates only the slot for its type, so
    values are hashed and shuffled in their native types. Text is rendered once per distinct
    value, or not at all if it is unused.
    """

    def __init__(
        self, frames: Sequence[DataFrame], columns: Iterable[SourceColumn]
    ) -> None:
        if not frames:
            raise ValueError("there are no tables to work on")
        self.frames = frames
        self._columns = list(columns)
        slot_types = dict.fromkeys(
            _slot_type(column.dtype) for column in self._columns
        ) or [StringType()]
        self._slots = {dtype: f"slot_{index}" for index, dtype in enumerate(slot_types)}

    @classmethod
    def of(
        cls,
        tables: Tables | Sequence[tuple[str, DataFrame]],
        fields: Mapping[str, Sequence[str]] | None = None,
    ) -> ColumnSet:
        """Select all columns of the given tables, or only the ``fields`` listed for each table."""
        named_tables = list(tables.items() if isinstance(tables, Mapping) else tables)
        columns: list[SourceColumn] = []
        for frame_index, (table, df) in enumerate(named_tables):
            for position, field in enumerate(df.schema):
                if fields is None or field.name in fields.get(table, ()):
                    columns.append(
                        SourceColumn(
                            len(columns),
                            table,
                            field.name,
                            field.dataType,
                            frame_index,
                            position,
                        )
                    )
        requested = {
            (table, name) for table, names in (fields or {}).items() for name in names
        }
        if missing := requested - {(column.table, column.name) for column in columns}:
            raise LookupError(f"no such columns: {sorted(missing)}")
        return cls([df for _, df in named_tables], columns)

    def __iter__(self) -> Iterator[SourceColumn]:
        return iter(self._columns)

    def __len__(self) -> int:
        return len(self._columns)

    @property
    def spark(self) -> SparkSession:
        return self.frames[0].sparkSession

    @property
    def ids(self) -> list[int]:
        return [column.id for column in self]

    @property
    def names(self) -> list[tuple[str, str]]:
        return [(column.table, column.name) for column in self]

    def where(self, predicate: Callable[[SourceColumn], bool]) -> ColumnSet:
        """Return the columns matching ``predicate``, preserving their ids. Other columns are never read."""
        return ColumnSet(self.frames, filter(predicate, self._columns))

    def strings(self) -> ColumnSet:
        return self.where(lambda column: column.is_string)

    def numbers(self) -> ColumnSet:
        return self._of_type(NumericType)

    def in_rows_where_any(self, predicate: Callable[[Column], Column]) -> ColumnSet:
        """Return the same columns, filtered at the scan to rows where any of them matches ``predicate``."""
        frames = list(self.frames)
        for frame_index, columns in groupby(
            self._columns, key=lambda column: column.frame
        ):
            frames[frame_index] = frames[frame_index].where(
                reduce(or_, (predicate(column_named(c.name)) for c in columns))
            )
        return ColumnSet(frames, self._columns)

    @cached_property
    def labels(self) -> DataFrame:
        """A ``(column_id, table_name, field)`` lookup table with one row per column, even for empty tables."""
        rows = [(column.id, column.table, column.name) for column in self]
        return create_local_table(
            self.spark, rows, "column_id int, table_name string, field string"
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``table_name`` and ``field`` by joining on ``column_id``."""
        return df.join(broadcast(self.labels), "column_id")

    def complete(self, *stats_dfs: DataFrame) -> DataFrame:
        """Left join ``stats_dfs`` onto one labelled row per column. Statistics are null for an empty table."""
        result_df = self.labels.coalesce(1)
        for stats_df in stats_dfs:
            result_df = result_df.join(stats_df, "column_id", "left")
        return result_df

    def row_counts(self) -> DataFrame:
        """Return ``(table_name, rec_count)`` for each table without reading any column."""
        table_names = {column.frame: column.table for column in self}
        count_dfs = [
            self.frames[frame_index].agg(
                lit(name).alias("table_name"), *named(rec_count="count(1)")
            )
            for frame_index, name in table_names.items()
        ]
        return union_all(
            count_dfs
            or [
                create_local_table(
                    self.spark, [], "table_name string, rec_count bigint"
                )
            ]
        )

    def cells(self, **passthrough: PassthroughColumn) -> DataFrame:
        """Return one row per cell, including the ``passthrough`` expressions evaluated on its source row."""
        return self._stacked(passthrough).withColumn("text", self._text)

    def counts(self, **group_keys: PassthroughColumn) -> DataFrame:
        """Return the ``freq`` of each distinct value, including null, per column and group."""
        return self._counted(self._stacked(group_keys), group_keys).withColumn(
            "byte_length", self.byte_length
        )

    def conditional_counts(self, **conditions: PassthroughColumn) -> DataFrame:
        """Count the rows that meet each named condition, per column and distinct value."""
        count_exprs = named(**{name: f"count_if({name})" for name in conditions})
        counts_df = (
            self._stacked(conditions)
            .groupBy("column_id", *self._slots.values())
            .agg(*count_exprs)
        )
        return counts_df.withColumn("text", self._text)

    def compact_counts(self, prefix_length: int) -> DataFrame:
        """Like :meth:`counts`, but replace each long string with its prefix plus a hash of the full value.

        This avoids shuffling or storing whole documents. Distinct strings stay distinct and
        ``byte_length`` is that of the original value. Long numeric strings are left unchanged.
        """
        slot = self._slots.get(StringType())
        if slot is None:
            return self.counts()
        max_length = prefix_length + _DIGEST_LENGTH
        is_long = F.expr(
            f"octet_length({slot}) > {max_length} AND length({slot}) > {max_length}"
        ) & ~looks_numeric(slot)
        compacted_sql = (
            f"concat(substring({slot}, 1, {prefix_length}), '#', sha2({slot}, 256))"
        )
        cells_df = (
            self._stacked({})
            .withColumn("long_bytes", when(is_long, octet_length(slot)))
            .withColumn(
                slot, F.expr(f"if(long_bytes IS NULL, {slot}, {compacted_sql})")
            )
        )
        byte_length = self._raw_length(F.expr("nvl(long_bytes, octet_length(text))"))
        return self._counted(cells_df, ["long_bytes"]).withColumn(
            "byte_length", byte_length
        )

    def aggregated(
        self, agg_templates: Mapping[str, str], **group_keys: PassthroughColumn
    ) -> DataFrame:
        """Aggregate per column and group, using SQL ``agg_templates`` over ``{value}`` and ``{byte_length}``.

        Columns are aggregated in wide format and only the results are unpivoted. This suits sketches,
        for which Spark falls back to sort-based aggregation once a task exceeds roughly a hundred groups.
        """
        result_dfs = []
        for frame_index, frame_columns in groupby(
            self._columns, key=lambda column: column.frame
        ):
            columns, input_exprs, structs = list(frame_columns), {}, []
            for column in columns:
                dtype, value_col, length_col = (
                    _slot_type(column.dtype),
                    f"value{column.id}",
                    f"length{column.id}",
                )
                input_exprs[value_col] = F.expr(
                    f"CAST(c{column.position} AS {dtype.simpleString()})"
                )
                text_length = octet_length(
                    render_text(input_exprs[value_col], dtype)
                ).cast("bigint")
                input_exprs[length_col] = shiftright(
                    text_length, int(isinstance(column.dtype, BinaryType))
                )
                agg_exprs = (
                    f"{sql.format(value=value_col, byte_length=length_col)} AS {name}"
                    for name, sql in agg_templates.items()
                )
                structs.append(
                    f"struct({column.id} AS column_id, {', '.join(agg_exprs)})"
                )
            df = self._prepared(self.frames[frame_index], columns, group_keys)
            df = limit_task_count(
                spread(
                    df.select(
                        *(f"c{column.position}" for column in columns), *group_keys
                    )
                )
            )
            agg_df = (
                df.withColumns(input_exprs)
                .groupBy(*group_keys)
                .agg(*named(records=f"array({', '.join(structs)})"))
            )
            result_dfs.append(agg_df.selectExpr(*group_keys, "inline(records)"))
        return union_all(result_dfs)

    def materialize(self, counts_df: DataFrame) -> DataFrame:
        """Materialize these columns' value counts to a scratch table, scaling shuffle partitions to the input."""
        with scale_shuffle_partitions(self.spark, self.frames):
            return materialize(counts_df)

    def reduce_counts(
        self,
        summarize: Callable[[DataFrame], DataFrame],
        **group_keys: PassthroughColumn,
    ) -> DataFrame:
        """Apply ``summarize`` to :meth:`counts` and materialize the result, using small tasks throughout.

        This suits counts over many groups: each value is stored once per group, so partial aggregation saves little.
        """
        with scale_shuffle_partitions(self.spark, self.frames):
            counts_df = self._counted(
                self._stacked(group_keys, spread_thinly), group_keys
            )
            return materialize(
                summarize(counts_df.withColumn("byte_length", self.byte_length))
            )

    @property
    def includes_row(self) -> Column:
        """Whether a long-format row belongs to one of these columns."""
        return col("column_id").isin(self.ids)

    @property
    def present(self) -> Column:
        """Whether the row's value is non-null."""
        return F.expr(
            " OR ".join(f"{slot} IS NOT NULL" for slot in self._slots.values())
        )

    @property
    def filled(self) -> Column:
        """Whether the row's value is neither null nor an empty string."""
        slot = self._slots.get(StringType())
        return self.present & F.expr(f"NOT {slot} <=> ''") if slot else self.present

    @property
    def byte_length(self) -> Column:
        """The length in bytes of the row's UTF-8 text, or of its raw value if binary."""
        return self._raw_length(octet_length("text"))

    @property
    def value_hash(self) -> Column:
        """A 64-bit hash of the row's value for use in sketches, or null if the value is null."""
        return when(self.present, xxhash64(*self._slots.values()))

    @property
    def number(self) -> Column:
        """The row's value as a double, or null if its text does not look numeric."""
        number_exprs = [
            _read_number(slot, dtype) for dtype, slot in self._slots.items()
        ]
        number = _coalesce_or_null(number_exprs, "double")
        excluded_columns = self._of_type(BinaryType, VariantType)
        return (
            when(~excluded_columns.includes_row, number) if excluded_columns else number
        )

    def timestamp(self, lenient: bool = False) -> Column:
        """Return the row's value as a timestamp, or null if its text is not a valid timestamp."""
        timestamp_exprs = [
            _read_timestamp(slot, dtype, lenient) for dtype, slot in self._slots.items()
        ]
        return _coalesce_or_null(timestamp_exprs, "timestamp_ntz")

    @property
    def scale(self) -> int:
        """The maximum decimal scale declared by any of the columns."""
        return max(
            (dtype.scale for dtype in self._slots if isinstance(dtype, DecimalType)),
            default=0,
        )

    def number_groups(self) -> list[ColumnSet]:
        """Split the columns into groups that cast losslessly to one numeric type, with headroom for arithmetic.

        Non-numeric columns go in the first group. Usually there is only one group.
        """
        float_columns = self._of_type(FloatType, DoubleType)
        exact_columns = self.where(lambda column: column.is_exact_number)
        groups = [exact_columns]
        if exact_columns._digits > _COMMON_TYPE_DIGITS:
            dtypes = dict.fromkeys(column.dtype for column in exact_columns)
            groups = [
                ColumnSet(self.frames, (c for c in exact_columns if c.dtype == dtype))
                for dtype in dtypes
            ]
        other_groups = [group for group in (*groups, float_columns) if group][1:]
        assigned_ids = {column.id for group in other_groups for column in group}
        return [self.where(lambda column: column.id not in assigned_ids), *other_groups]

    @property
    def number_type(self) -> str:
        """The SQL type of :attr:`numeric_value`. Raises ``TypeError`` if there are several :meth:`number_groups`."""
        if len(self.number_groups()) > 1:
            raise TypeError("no one type holds the numbers of all these columns")
        return (
            "double"
            if self._of_type(FloatType, DoubleType)
            else f"decimal({self._digits},{self.scale})"
        )

    @property
    def numeric_value(self) -> Column:
        """The row's value cast losslessly to :attr:`number_type`, or null unless finite and of a numeric type."""
        common_type = self.number_type
        slots = (
            slot
            for dtype, slot in self._slots.items()
            if isinstance(dtype, NumericType)
        )
        cast_exprs = [f"CAST({slot} AS {common_type})" for slot in slots]
        return _coalesce_or_null(
            map(_finite_or_null if common_type == "double" else F.expr, cast_exprs),
            common_type,
        )

    @property
    def _digits(self) -> int:
        return (
            max(
                (
                    _get_integer_digits(column.dtype)
                    for column in self
                    if column.is_exact_number
                ),
                default=1,
            )
            + self.scale
        )

    @cached_property
    def _text(self) -> Column:
        return coalesce(
            *(render_text(col(slot), dtype) for dtype, slot in self._slots.items())
        )

    def _of_type(self, *types: type[DataType]) -> ColumnSet:
        return self.where(lambda column: isinstance(column.dtype, types))

    def _raw_length(self, text_length: Column) -> Column:
        if binary_columns := self._of_type(BinaryType):
            decoded_length = shiftright(text_length, 1)
            text_length = when(binary_columns.includes_row, decoded_length).otherwise(
                text_length
            )
        return text_length.cast("bigint")

    def _counted(self, cells_df: DataFrame, group_keys: Iterable[str]) -> DataFrame:
        counts_df = cells_df.groupBy(
            "column_id", *group_keys, *self._slots.values()
        ).agg(F.expr("count(1) AS freq"))
        return counts_df.withColumn("text", self._text)

    def _stacked(
        self,
        passthrough: Mapping[str, PassthroughColumn],
        repartition: Repartitioner = spread,
    ) -> DataFrame:
        if not self._columns:
            empty_df = self._prepared(self.frames[0], [], passthrough).limit(0)
            return empty_df.selectExpr(
                *passthrough, "0 AS column_id", "string(NULL) AS slot_0"
            )
        return union_all(
            self._stack_table(
                self.frames[frame_index], list(columns), passthrough, repartition
            )
            for frame_index, columns in groupby(
                self._columns, key=lambda column: column.frame
            )
        )

    def _stack_table(
        self,
        df: DataFrame,
        columns: Sequence[SourceColumn],
        passthrough: Mapping[str, PassthroughColumn],
        repartition: Repartitioner,
    ) -> DataFrame:
        stack_args = [str(len(columns))]
        for column in columns:
            stack_args.append(str(column.id))
            for dtype in self._slots:
                value = (
                    f"c{column.position}"
                    if dtype == _slot_type(column.dtype)
                    else "NULL"
                )
                stack_args.append(f"CAST({value} AS {dtype.simpleString()})")
        stack_sql = f"stack({', '.join(stack_args)}) AS (column_id, {', '.join(self._slots.values())})"
        selected_cols = [f"c{column.position}" for column in columns]
        prepared_df = self._prepared(df, columns, passthrough).selectExpr(
            *selected_cols, *passthrough
        )
        return repartition(prepared_df).selectExpr(*passthrough, stack_sql)

    @staticmethod
    def _prepared(
        df: DataFrame,
        columns: Sequence[SourceColumn],
        passthrough: Mapping[str, PassthroughColumn],
    ) -> DataFrame:
        """Rename columns by position so that source names cannot collide with internal ones."""
        passthrough_exprs = [
            value if isinstance(value, Column) else value(df)
            for value in passthrough.values()
        ]
        aliases = [f"c{position}" for position in range(len(df.columns))]
        renamed_df = (
            df.select("*", *passthrough_exprs) if passthrough_exprs else df
        ).toDF(*aliases, *passthrough)
        conversions = {
            aliases[column.position]: plain_value(
                col(aliases[column.position]), column.dtype
            )
            for column in columns
            if not is_text_comparable(column.dtype)
        }
        return renamed_df.withColumns(conversions) if conversions else renamed_df


def per_number_type(
    *numeric_cols: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Run the decorated operator once per number group, so one column's type cannot affect another's result.

    If there are several groups, the output columns in ``numeric_cols`` are converted to plain decimal strings.
    """

    def stringify_numbers(df: DataFrame) -> DataFrame:
        text_exprs = {
            name: render_text(col(name), df.schema[name].dataType)
            for name in numeric_cols
        }
        return df.withColumns(
            {name: normalize_number(text) for name, text in text_exprs.items()}
        )

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def wrapper(columns: ColumnSet, *args, **kwargs) -> DataFrame:
            result_dfs = [
                operator(group, *args, **kwargs) for group in columns.number_groups()
            ]
            return (
                result_dfs[0]
                if len(result_dfs) == 1
                else union_all(map(stringify_numbers, result_dfs))
            )

        return wrapper

    return decorator


def _slot_type(dtype: DataType) -> DataType:
    dtype = get_comparable_type(dtype)
    if isinstance(dtype, IntegralType):
        return LongType()
    if isinstance(dtype, DecimalType):
        # Spark stores decimals with precision up to 18 in a single 64-bit long.
        return DecimalType(18 if dtype.precision <= 18 else 38, dtype.scale)
    return dtype


def _get_integer_digits(dtype: DataType) -> int:
    if isinstance(dtype, DecimalType):
        return dtype.precision - dtype.scale
    return 19 if isinstance(dtype, LongType) else 10


def _coalesce_or_null(exprs: Iterable[Column | None], sql_type: str) -> Column:
    valid_exprs = [expr for expr in exprs if expr is not None]
    return (
        coalesce(*valid_exprs) if valid_exprs else F.expr(f"CAST(NULL AS {sql_type})")
    )


def _read_number(slot: str, dtype: DataType) -> Column | None:
    if isinstance(dtype, StringType):
        return as_number(slot)
    if isinstance(dtype, FloatType):
        # Cast to double via string so that 1.33 does not become 1.3300000429.
        return _finite_or_null(f"double(string({slot}))")
    if isinstance(dtype, DoubleType):
        return _finite_or_null(slot)
    return F.expr(f"double({slot})") if isinstance(dtype, NumericType) else None


def _finite_or_null(number: str) -> Column:
    return F.expr(f"if(abs({number}) < double('Infinity'), {number}, NULL)")


def _read_timestamp(slot: str, dtype: DataType, lenient: bool) -> Column | None:
    if isinstance(dtype, StringType):
        return as_timestamp(slot, lenient)
    if not isinstance(
        dtype, (TimestampNTZType, DateType) if lenient else TimestampNTZType
    ):
        return None
    is_valid_sql = f"year({slot}) BETWEEN 1 AND 9999"
    if not lenient:
        is_valid_sql += f" AND extract(SECOND FROM {slot}) = second({slot})"
    return F.expr(f"if({is_valid_sql}, CAST({slot} AS timestamp_ntz), NULL)")
