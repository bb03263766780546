"""DataFrame transformations, grouped by the table or model they operate on."""
