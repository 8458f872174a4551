"""Tables, transformations, reports and jobs for the weather and retail warehouses."""
