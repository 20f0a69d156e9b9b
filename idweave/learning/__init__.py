"""Jobs that train on reviews or the block list, using Spark aggregates as features and MLlib models."""
