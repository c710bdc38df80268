"""Extract typed columns from JSON documents that share a schema."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skytally.functions import strict_json

# Suffix for a dotted-path segment that selects the first element of an array.
FIRST_ELEMENT = "[0]"


def get_field(document: str, path: str) -> str:
    """Return SQL for the field at the dotted `path` of a document parsed by `JsonLayout.parsed`."""
    array_path, separator, leaf = path.partition(f"{FIRST_ELEMENT}.")
    return (
        strict_json.get_variant_field(f"get({document}.{array_path}, 0)", leaf)
        if separator
        else f"{document}.{path}"
    )


@dataclass(frozen=True)
class JsonLayout:
    """Maps each column to its JSON path (one or two segments) and SQL type."""

    fields: Mapping[str, tuple[str, str]]

    def with_values(
        self,
        df: DataFrame,
        json_expr: str,
        alias: str,
        columns: Collection[str] = (),
        nullable: Collection[str] = (),
    ) -> DataFrame:
        """Add a struct column `alias` holding `columns` (all by default). Missing, null or mistyped fields are null.

        The struct itself is null unless the SQL expression `json_expr` is exactly one complete JSON object. Each
        string column in `nullable` also gets a `<column>_is_null` flag, true only for an explicit JSON null.
        """
        selected_fields = {
            column: field
            for column, field in self.fields.items()
            if column in (columns or self.fields)
        }
        field_exprs = []
        for column, (path, sql_type) in selected_fields.items():
            field_exprs.append(
                f"{strict_json.field_value(get_field('_object', path), sql_type)} AS {column}"
            )
            if column in nullable:
                field_exprs.append(
                    f"is_variant_null({get_field('_object', path)}) AS {column}_is_null"
                )
        struct_expr = f"if(_object IS NULL, NULL, struct({', '.join(field_exprs)}))"
        strict_json.allow_duplicate_keys(df.sparkSession)
        parsed_df = df.selectExpr(
            "*",
            f"{strict_json.once(self.parsed(json_expr, strict_json.field_type, selected_fields))} AS _object",
        )
        return parsed_df.selectExpr(
            "* EXCEPT (_object)", f"{strict_json.once(struct_expr)} AS {alias}"
        )

    def parsed(
        self,
        json_expr: str,
        leaf_type: Callable[[str], str],
        columns: Collection[str] = (),
    ) -> str:
        """Return SQL that fully parses `json_expr`, reading each column of `sql_type` as `leaf_type(sql_type)`."""
        fields = [self.fields[column] for column in columns or self.fields]
        leaves_by_parent: dict[str, list[str]] = {}
        for path, sql_type in fields:
            parent, _, leaf = path.rpartition(".")
            leaves_by_parent.setdefault(parent, []).append(
                f"{leaf} {leaf_type(sql_type)}"
            )
        schema = leaves_by_parent.pop("", [])
        for parent, members in leaves_by_parent.items():
            # Parse array elements as variants, since only the first element has to match a specific type.
            parent_type = (
                "array<variant>"
                if parent.endswith(FIRST_ELEMENT)
                else f"struct<{', '.join(members)}>"
            )
            schema.append(f"{parent.removesuffix(FIRST_ELEMENT)} {parent_type}")
        return strict_json.parse_object(
            json_expr, schema, [path.partition(FIRST_ELEMENT)[0] for path, _ in fields]
        )
