"""Table operators: preparation, sampling, ranks, features, models, evaluation, reports, messages."""
