"""Generic DataFrame operators: storage, quality checks, cumulative
dimensions, type-2 history, activity lists, reduced facts and joins."""
