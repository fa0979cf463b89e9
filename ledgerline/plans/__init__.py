"""Multi-step jobs and result bundles built from the operators."""
