"""Query patterns that balance work across the cluster when keys are skewed."""
