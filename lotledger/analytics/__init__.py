"""Market reports over staged sales: prices, growth, volume, resales and price indexes."""
