"""DataFrame-to-DataFrame operators for scorecards, features, models and projections."""
