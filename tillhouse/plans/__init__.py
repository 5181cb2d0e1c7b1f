"""Reports and analyses, each a function from warehouse tables to a DataFrame."""
