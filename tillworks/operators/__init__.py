"""Business logic, implemented as DataFrame transformations.

Parameter names indicate which table an operator expects:

``order_items``  raw order lines, including duplicates
``items``        order lines after ``lines.clean_order_items``
``lines``        cleaned lines of completed orders, from ``lines.completed_lines``
``sales``        one row per completed order with its net revenue, from ``lines.completed_sales``
``matrix``       units per customer and product, from ``similarity.purchase_matrix``
"""
