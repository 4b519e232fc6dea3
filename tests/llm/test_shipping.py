import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from fleetsift import llm
from fleetsift.llm.near_dedup import document_similarity_config
from fleetsift.llm.paragraph_dedup import paragraph_similarity_config


def test_task_code_unpickles_on_executor_without_package_installed():
    module_names = (
        f"{llm.__name__}.{module.name}" for module in pkgutil.iter_modules(llm.__path__)
    )
    batch_functions = [
        function
        for module in map(importlib.import_module, module_names)
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if "batches" in inspect.signature(function).parameters
    ]
    payload = cloudpickle.dumps(
        [*batch_functions, document_similarity_config(), paragraph_similarity_config()]
    )
    unpickle_script = "import pickle, sys; sys.modules['fleetsift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", unpickle_script], input=payload, check=True)
