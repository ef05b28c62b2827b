"""Predictive models and segmentations trained on the star schema."""
