"""Retail pipeline that builds a star schema, sales reports and customer models from shop exports."""
