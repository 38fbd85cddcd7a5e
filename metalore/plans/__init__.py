"""End-to-end jobs built from the operators: knowledge base, recommendation, meta-model, runs."""
