"""Data marts built from sales line items: visits, client retention and the star schema."""
