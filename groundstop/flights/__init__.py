"""Flight domain logic: cleaning, feature engineering and scoring."""
