"""Layer jobs: extract to raw, validate, raw to bronze, bronze to silver, silver to gold, publish."""
