"""Additive schema evolution. Parquet resolves columns by name, so new fields are read as null from old files."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

FieldPath = tuple[str, ...]


class IncompatibleSchemaError(ValueError):
    """A schema change would make existing data unreadable or cause it to be misinterpreted."""


def find_added_fields(old: StructType, new: StructType) -> dict[FieldPath, DataType]:
    """Return the fields that ``new`` adds, including nested fields.

    Field order is ignored. Raises :class:`IncompatibleSchemaError` if the change is not purely additive.
    """
    return dict(_iter_added_fields(old, new, ()))


def merge_schemas(existing: DataType, incoming: DataType) -> DataType:
    """Recursively add the fields found only in ``incoming`` to ``existing``, at the end of their parent struct."""
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(merge_schemas(existing.elementType, incoming.elementType))
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        return existing
    incoming_types = {field.name: field.dataType for field in incoming}
    merged_fields = [
        StructField(
            field.name, merge_schemas(field.dataType, incoming_types.get(field.name))
        )
        for field in existing
    ]
    return StructType(
        merged_fields
        + [field for field in incoming if field.name not in existing.names]
    )


def _iter_added_fields(
    old: DataType, new: DataType, path: FieldPath
) -> Iterator[tuple[FieldPath, DataType]]:
    def build_error(message: str, *name: str) -> IncompatibleSchemaError:
        return IncompatibleSchemaError(f"{'.'.join((*path, *name))} {message}")

    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        yield from _iter_added_fields(
            old.elementType, new.elementType, (*path, "element")
        )
    elif isinstance(old, StructType) and isinstance(new, StructType):
        for name in old.names:
            if name not in new.names:
                raise build_error("would be dropped", name)
        for field in new:
            if sum(name.lower() == field.name.lower() for name in new.names) > 1:
                raise build_error("would occur twice", field.name)
            if field.name in old.names:
                yield from _iter_added_fields(
                    old[field.name].dataType, field.dataType, (*path, field.name)
                )
            elif field.nullable:
                yield (*path, field.name), field.dataType
            else:
                raise build_error(
                    "must be optional, since stored rows lack it", field.name
                )
    elif old != new:
        raise build_error(
            f"would change from {old.simpleString()} to {new.simpleString()}"
        )
