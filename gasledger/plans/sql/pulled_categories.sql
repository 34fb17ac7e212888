SELECT unnest(['Demand', 'Supplies', 'Storage', 'Linepack', 'Price', 'LNG', 'Weather',
               'Operating Margins', 'Balancing', 'Shrinkage']) AS category
