"""DataFrame -> DataFrame operators: parsing steps, aggregates, ordered folds, word
statistics, validation, report rendering and user-function hooks."""
