"""The twelve warehouse tables: staging, five dimensions, the sales fact and five marts."""
